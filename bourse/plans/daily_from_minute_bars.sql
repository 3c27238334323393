-- Daily bars rolled up from accepted minute bars.
WITH mb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "time" ORDER BY ingested_at DESC, close DESC NULLS LAST,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volumn DESC NULLS LAST, amount DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM minute_bars) WHERE rn = 1),
acc AS (
  SELECT symbol, "time", open, close, high, low, volumn, amount, price FROM mb
  WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volumn IS NOT NULL AND price IS NOT NULL
    AND high >= low AND high >= greatest(open, close) AND low <= least(open, close))
SELECT symbol, CAST("time" AS DATE) AS trade_date, arg_min(open, "time") AS open, arg_max(close, "time") AS close,
       max(high) AS high, min(low) AS low, sum(volumn) AS volume, sum(amount) AS amount, count(*) AS bars
FROM acc GROUP BY symbol, CAST("time" AS DATE)
