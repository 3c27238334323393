-- Per stock: bar keys, keys revised with other values, surplus exact copies, longest revision delay in hours.
WITH copies AS (
  SELECT symbol, trade_date, fetched_at, count(*) AS n
  FROM stock_daily
  GROUP BY symbol, trade_date, open, close, high, low, volume, amount, amplitude, pct_change, change_amt, turnover, fetched_at),
per_key AS (
  SELECT symbol, trade_date, count(*) AS versions, sum(n - 1) AS repeats, min(fetched_at) AS first, max(fetched_at) AS last
  FROM copies GROUP BY symbol, trade_date)
SELECT symbol, count(*) AS bars, count(*) FILTER (WHERE versions > 1) AS revised, sum(repeats) AS repeats,
       max((epoch_us(last) - epoch_us(first)) / 3.6e9) AS max_revision_hours
FROM per_key GROUP BY symbol
