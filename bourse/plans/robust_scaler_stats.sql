-- Count and quartiles (linear interpolation) per stock and bar metric.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
long AS (
  SELECT symbol, 'open' AS metric, open AS value FROM clean
  UNION ALL SELECT symbol, 'high' AS metric, high AS value FROM clean
  UNION ALL SELECT symbol, 'close' AS metric, close AS value FROM clean
  UNION ALL SELECT symbol, 'low' AS metric, low AS value FROM clean
  UNION ALL SELECT symbol, 'volume' AS metric, volume AS value FROM clean
  UNION ALL SELECT symbol, 'amount' AS metric, amount AS value FROM clean
  UNION ALL SELECT symbol, 'amplitude' AS metric, amplitude AS value FROM clean
  UNION ALL SELECT symbol, 'turnover' AS metric, turnover AS value FROM clean)
SELECT symbol, metric, count(value) AS n,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM long GROUP BY symbol, metric
