-- One stock's five-minute bars (built from the latest delivery of each one-minute bar) whose range is not flat.
WITH d AS (SELECT DISTINCT * FROM minute_bars),
l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "time" ORDER BY ingested_at DESC, close DESC NULLS LAST,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volumn DESC NULLS LAST, amount DESC NULLS LAST,
      price DESC NULLS LAST) AS rn
  FROM d WHERE symbol = '700000') WHERE rn = 1),
s AS (SELECT *, date_trunc('day', "time") + to_seconds(CAST(ceil(epoch("time" - date_trunc('day', "time")) / 300.0) * 300 AS BIGINT)) AS stamp
      FROM l),
b AS (SELECT stamp AS "time", arg_min_null(open, "time") AS open, max(high) AS high, min(low) AS low, arg_max_null(close, "time") AS close,
             sum(volumn) AS volumn, sum(amount) AS amount,
             CASE WHEN sum(volumn) <> 0 THEN sum(amount) / (sum(volumn) * 100) END AS price
      FROM s GROUP BY stamp)
SELECT * FROM b WHERE high > low
