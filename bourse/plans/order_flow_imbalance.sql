-- Buy, sell and neutral lots and imbalance per stock and minute.
WITH tr AS (
  SELECT DISTINCT ON (trade_id) * FROM ticks WHERE price IS NOT NULL AND lots > 0),
st AS (
  SELECT *, hour(ts) * 60 + minute(ts) AS m FROM tr),
sm AS (
  SELECT *, date_trunc('day', ts) + to_minutes(CASE WHEN m < 570 THEN 571 WHEN m >= 690 AND m < 780 THEN 690
                                                    WHEN m >= 900 THEN 900 ELSE m + 1 END) AS stamp
  FROM st)
SELECT symbol, stamp AS "time",
       coalesce(sum(lots) FILTER (WHERE upper(side) = 'B'), 0) AS buy_lots,
       coalesce(sum(lots) FILTER (WHERE upper(side) = 'S'), 0) AS sell_lots,
       coalesce(sum(lots) FILTER (WHERE side IS NULL OR upper(side) NOT IN ('B', 'S')), 0) AS neutral_lots,
       CASE WHEN coalesce(sum(lots) FILTER (WHERE upper(side) IN ('B', 'S')), 0) <> 0 THEN
         (coalesce(sum(lots) FILTER (WHERE upper(side) = 'B'), 0) - coalesce(sum(lots) FILTER (WHERE upper(side) = 'S'), 0))
         / coalesce(sum(lots) FILTER (WHERE upper(side) IN ('B', 'S')), 0) END AS imbalance
FROM sm GROUP BY symbol, stamp
