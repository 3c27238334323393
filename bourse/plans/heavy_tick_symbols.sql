-- Ten stocks with most trades per day and their share of the day's trades.
WITH u AS (SELECT DISTINCT ON (trade_id) * FROM ticks),
c AS (SELECT CAST(ts AS DATE) AS trade_date, symbol, count(*) AS trades FROM u GROUP BY 1, 2),
r AS (SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY trades DESC, symbol) AS INTEGER) AS rank,
             symbol, trades, trades / sum(trades) OVER (PARTITION BY trade_date) AS share FROM c)
SELECT * FROM r WHERE rank <= 10
