-- Accepted bars at the 240 session stamps, stamps missing and zero-volume bars per stock and day.
WITH mb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "time" ORDER BY ingested_at DESC, close DESC NULLS LAST,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volumn DESC NULLS LAST, amount DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM minute_bars) WHERE rn = 1),
acc AS (
  SELECT symbol, "time", open, close, high, low, volumn, amount, price FROM mb
  WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volumn IS NOT NULL AND price IS NOT NULL
    AND high >= low AND high >= greatest(open, close) AND low <= least(open, close)),
s AS (SELECT *, hour("time") * 60 + minute("time") AS m, second("time") AS sec FROM acc)
SELECT symbol, CAST("time" AS DATE) AS trade_date,
       count(*) FILTER (WHERE sec = 0 AND ((m > 570 AND m <= 690) OR (m > 780 AND m <= 900))) AS bars,
       240 - count(*) FILTER (WHERE sec = 0 AND ((m > 570 AND m <= 690) OR (m > 780 AND m <= 900))) AS missing,
       count(*) FILTER (WHERE volumn = 0) AS zero_volume
FROM s GROUP BY symbol, CAST("time" AS DATE)
