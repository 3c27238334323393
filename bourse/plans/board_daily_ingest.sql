-- Current daily board bar per (board_name, trade_date).
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board_name, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM board_daily) WHERE rn = 1)
SELECT board_name, trade_date, open, close, high, low, volume, amount, amplitude, pct_change, change_amt, turnover, fetched_at FROM clean
