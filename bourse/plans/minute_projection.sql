-- Per-bar return in percent (NULL when open is 0 or missing).
WITH d AS (SELECT DISTINCT * FROM minute_bars)
SELECT symbol, "time", CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS ret_pct FROM d
