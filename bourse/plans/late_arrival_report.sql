-- Trades, trades over a minute late and the worst delay per stock and day.
WITH u AS (SELECT DISTINCT ON (trade_id) * FROM ticks)
SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS trades,
       count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 60000000) AS late,
       max((epoch_us(recv_ts) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM u GROUP BY symbol, CAST(ts AS DATE)
