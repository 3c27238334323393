-- Largest fall from the running peak of close, with peak and trough dates.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
s AS (
  SELECT symbol, trade_date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS peak
  FROM clean WHERE close > 0),
d AS (SELECT *, 1 - close / peak AS dd FROM s),
m AS (SELECT symbol, max(dd) AS max_drawdown FROM d GROUP BY symbol),
t AS (SELECT d.symbol, min(d.trade_date) AS trough_date FROM d JOIN m ON d.symbol = m.symbol AND d.dd = m.max_drawdown GROUP BY d.symbol),
p AS (SELECT t.symbol, t.trough_date, d.peak FROM t JOIN d ON d.symbol = t.symbol AND d.trade_date = t.trough_date)
SELECT m.symbol, m.max_drawdown,
       (SELECT min(s.trade_date) FROM s WHERE s.symbol = p.symbol AND s.trade_date <= p.trough_date AND s.close = p.peak) AS peak_date,
       p.trough_date
FROM m JOIN p ON m.symbol = p.symbol
