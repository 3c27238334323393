-- Feed amplitude against (high - low) / previous close x 100.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
s AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM clean)
SELECT symbol, trade_date, amplitude, (high - low) / prev_close * 100 AS recomputed,
       abs(amplitude - (high - low) / prev_close * 100) > 0.01 AS mismatch
FROM s
WHERE high IS NOT NULL AND low IS NOT NULL AND amplitude IS NOT NULL AND prev_close IS NOT NULL AND prev_close <> 0
