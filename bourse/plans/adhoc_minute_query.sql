-- One stock's bars in a time range with close > open and volume >= 100.
WITH d AS (SELECT DISTINCT * FROM minute_bars)
SELECT "time", open, close, volumn FROM d
WHERE symbol = '700000' AND "time" BETWEEN TIMESTAMP '2000-09-01 00:00:00' AND TIMESTAMP '2026-12-31 15:00:00'
  AND close > open AND volumn >= 100
