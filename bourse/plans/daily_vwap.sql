-- Trades, lots, VWAP, first and last price per stock and day.
WITH tr AS (
  SELECT DISTINCT ON (trade_id) * FROM ticks WHERE price IS NOT NULL AND lots > 0),
st AS (
  SELECT *, hour(ts) * 60 + minute(ts) AS m FROM tr),
sm AS (
  SELECT *, date_trunc('day', ts) + to_minutes(CASE WHEN m < 570 THEN 571 WHEN m >= 690 AND m < 780 THEN 690
                                                    WHEN m >= 900 THEN 900 ELSE m + 1 END) AS stamp
  FROM st)
SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS trades, sum(lots) AS lots,
       sum(amount) / (100 * sum(lots)) AS vwap,
       arg_min(price, (ts, trade_id)) AS first_price, arg_max(price, (ts, trade_id)) AS last_price
FROM tr GROUP BY symbol, CAST(ts AS DATE)
