-- Busy bars whose average price lies within the bar's range.
WITH d AS (SELECT DISTINCT * FROM minute_bars)
SELECT symbol, "time", close, volumn, price FROM d WHERE volumn > 500 AND price BETWEEN low AND high
