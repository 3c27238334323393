-- Bar count, range, volume and value of one stock's minute bars.
WITH d AS (SELECT DISTINCT * FROM minute_bars)
SELECT count(*) AS bars, max(high) AS high, min(low) AS low, sum(volumn) AS volumn, sum(amount) AS amount
FROM d WHERE symbol = '700000'
