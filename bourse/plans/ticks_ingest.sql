-- Accepted trades, one per trade_id, side upper-cased.
WITH u AS (SELECT DISTINCT ON (trade_id) * FROM ticks)
SELECT trade_id, symbol, ts, price, lots, amount, upper(side) AS side, recv_ts FROM u WHERE price IS NOT NULL AND lots > 0
