-- Five-bar moving average of one stock's minute close.
WITH d AS (SELECT DISTINCT * FROM minute_bars)
SELECT "time", close, avg(close) OVER (ORDER BY "time", ingested_at ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5
FROM d WHERE symbol = '700000'
