-- Bars, first and last day, and market trading days without a bar, per stock.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
days AS (SELECT DISTINCT trade_date FROM clean),
per AS (SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date FROM clean GROUP BY symbol)
SELECT symbol, bars, first_date, last_date,
       (SELECT count(*) FROM days WHERE days.trade_date BETWEEN per.first_date AND per.last_date) - bars AS missing_days
FROM per
