-- Feed turnover against volume x 100 / float shares x 100.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
j AS (
  SELECT c.symbol, c.trade_date, c.turnover,
         CASE WHEN s.float_shares IS NULL OR s.float_shares = 0 THEN NULL
              ELSE c.volume * 100 / s.float_shares * 100 END AS recomputed
  FROM clean c JOIN securities s ON c.symbol = s.symbol
  WHERE c.turnover IS NOT NULL AND c.volume IS NOT NULL)
SELECT symbol, trade_date, turnover, recomputed, abs(turnover - recomputed) > 0.01 AS mismatch FROM j
