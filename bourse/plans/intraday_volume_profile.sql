-- Average share of the day's lots per minute of the session, per stock.
WITH tr AS (
  SELECT DISTINCT ON (trade_id) * FROM ticks WHERE price IS NOT NULL AND lots > 0),
st AS (
  SELECT *, hour(ts) * 60 + minute(ts) AS m FROM tr),
sm AS (
  SELECT *, date_trunc('day', ts) + to_minutes(CASE WHEN m < 570 THEN 571 WHEN m >= 690 AND m < 780 THEN 690
                                                    WHEN m >= 900 THEN 900 ELSE m + 1 END) AS stamp
  FROM st),
pm AS (SELECT symbol, CAST(ts AS DATE) AS d, stamp, sum(lots) AS lots FROM sm GROUP BY symbol, CAST(ts AS DATE), stamp),
pd AS (SELECT symbol, d, sum(lots) AS day_lots FROM pm GROUP BY symbol, d),
nd AS (SELECT symbol, count(*) AS days FROM pd GROUP BY symbol)
SELECT pm.symbol, strftime(pm.stamp, '%H:%M') AS minute, any_value(nd.days) AS days,
       sum(pm.lots / pd.day_lots) / any_value(nd.days) AS share
FROM pm JOIN pd ON pm.symbol = pd.symbol AND pm.d = pd.d JOIN nd ON pm.symbol = nd.symbol
GROUP BY pm.symbol, strftime(pm.stamp, '%H:%M')
