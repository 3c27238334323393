-- Thirty lags of each bar metric per stock, element K = K rows earlier.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1)
SELECT symbol, trade_date,
       [lag(open, 1) OVER w, lag(open, 2) OVER w, lag(open, 3) OVER w, lag(open, 4) OVER w, lag(open, 5) OVER w, lag(open, 6) OVER w, lag(open, 7) OVER w, lag(open, 8) OVER w, lag(open, 9) OVER w, lag(open, 10) OVER w, lag(open, 11) OVER w, lag(open, 12) OVER w, lag(open, 13) OVER w, lag(open, 14) OVER w, lag(open, 15) OVER w, lag(open, 16) OVER w, lag(open, 17) OVER w, lag(open, 18) OVER w, lag(open, 19) OVER w, lag(open, 20) OVER w, lag(open, 21) OVER w, lag(open, 22) OVER w, lag(open, 23) OVER w, lag(open, 24) OVER w, lag(open, 25) OVER w, lag(open, 26) OVER w, lag(open, 27) OVER w, lag(open, 28) OVER w, lag(open, 29) OVER w, lag(open, 30) OVER w] AS open_lags,
       [lag(high, 1) OVER w, lag(high, 2) OVER w, lag(high, 3) OVER w, lag(high, 4) OVER w, lag(high, 5) OVER w, lag(high, 6) OVER w, lag(high, 7) OVER w, lag(high, 8) OVER w, lag(high, 9) OVER w, lag(high, 10) OVER w, lag(high, 11) OVER w, lag(high, 12) OVER w, lag(high, 13) OVER w, lag(high, 14) OVER w, lag(high, 15) OVER w, lag(high, 16) OVER w, lag(high, 17) OVER w, lag(high, 18) OVER w, lag(high, 19) OVER w, lag(high, 20) OVER w, lag(high, 21) OVER w, lag(high, 22) OVER w, lag(high, 23) OVER w, lag(high, 24) OVER w, lag(high, 25) OVER w, lag(high, 26) OVER w, lag(high, 27) OVER w, lag(high, 28) OVER w, lag(high, 29) OVER w, lag(high, 30) OVER w] AS high_lags,
       [lag(close, 1) OVER w, lag(close, 2) OVER w, lag(close, 3) OVER w, lag(close, 4) OVER w, lag(close, 5) OVER w, lag(close, 6) OVER w, lag(close, 7) OVER w, lag(close, 8) OVER w, lag(close, 9) OVER w, lag(close, 10) OVER w, lag(close, 11) OVER w, lag(close, 12) OVER w, lag(close, 13) OVER w, lag(close, 14) OVER w, lag(close, 15) OVER w, lag(close, 16) OVER w, lag(close, 17) OVER w, lag(close, 18) OVER w, lag(close, 19) OVER w, lag(close, 20) OVER w, lag(close, 21) OVER w, lag(close, 22) OVER w, lag(close, 23) OVER w, lag(close, 24) OVER w, lag(close, 25) OVER w, lag(close, 26) OVER w, lag(close, 27) OVER w, lag(close, 28) OVER w, lag(close, 29) OVER w, lag(close, 30) OVER w] AS close_lags,
       [lag(low, 1) OVER w, lag(low, 2) OVER w, lag(low, 3) OVER w, lag(low, 4) OVER w, lag(low, 5) OVER w, lag(low, 6) OVER w, lag(low, 7) OVER w, lag(low, 8) OVER w, lag(low, 9) OVER w, lag(low, 10) OVER w, lag(low, 11) OVER w, lag(low, 12) OVER w, lag(low, 13) OVER w, lag(low, 14) OVER w, lag(low, 15) OVER w, lag(low, 16) OVER w, lag(low, 17) OVER w, lag(low, 18) OVER w, lag(low, 19) OVER w, lag(low, 20) OVER w, lag(low, 21) OVER w, lag(low, 22) OVER w, lag(low, 23) OVER w, lag(low, 24) OVER w, lag(low, 25) OVER w, lag(low, 26) OVER w, lag(low, 27) OVER w, lag(low, 28) OVER w, lag(low, 29) OVER w, lag(low, 30) OVER w] AS low_lags,
       [lag(volume, 1) OVER w, lag(volume, 2) OVER w, lag(volume, 3) OVER w, lag(volume, 4) OVER w, lag(volume, 5) OVER w, lag(volume, 6) OVER w, lag(volume, 7) OVER w, lag(volume, 8) OVER w, lag(volume, 9) OVER w, lag(volume, 10) OVER w, lag(volume, 11) OVER w, lag(volume, 12) OVER w, lag(volume, 13) OVER w, lag(volume, 14) OVER w, lag(volume, 15) OVER w, lag(volume, 16) OVER w, lag(volume, 17) OVER w, lag(volume, 18) OVER w, lag(volume, 19) OVER w, lag(volume, 20) OVER w, lag(volume, 21) OVER w, lag(volume, 22) OVER w, lag(volume, 23) OVER w, lag(volume, 24) OVER w, lag(volume, 25) OVER w, lag(volume, 26) OVER w, lag(volume, 27) OVER w, lag(volume, 28) OVER w, lag(volume, 29) OVER w, lag(volume, 30) OVER w] AS volume_lags,
       [lag(amount, 1) OVER w, lag(amount, 2) OVER w, lag(amount, 3) OVER w, lag(amount, 4) OVER w, lag(amount, 5) OVER w, lag(amount, 6) OVER w, lag(amount, 7) OVER w, lag(amount, 8) OVER w, lag(amount, 9) OVER w, lag(amount, 10) OVER w, lag(amount, 11) OVER w, lag(amount, 12) OVER w, lag(amount, 13) OVER w, lag(amount, 14) OVER w, lag(amount, 15) OVER w, lag(amount, 16) OVER w, lag(amount, 17) OVER w, lag(amount, 18) OVER w, lag(amount, 19) OVER w, lag(amount, 20) OVER w, lag(amount, 21) OVER w, lag(amount, 22) OVER w, lag(amount, 23) OVER w, lag(amount, 24) OVER w, lag(amount, 25) OVER w, lag(amount, 26) OVER w, lag(amount, 27) OVER w, lag(amount, 28) OVER w, lag(amount, 29) OVER w, lag(amount, 30) OVER w] AS amount_lags,
       [lag(amplitude, 1) OVER w, lag(amplitude, 2) OVER w, lag(amplitude, 3) OVER w, lag(amplitude, 4) OVER w, lag(amplitude, 5) OVER w, lag(amplitude, 6) OVER w, lag(amplitude, 7) OVER w, lag(amplitude, 8) OVER w, lag(amplitude, 9) OVER w, lag(amplitude, 10) OVER w, lag(amplitude, 11) OVER w, lag(amplitude, 12) OVER w, lag(amplitude, 13) OVER w, lag(amplitude, 14) OVER w, lag(amplitude, 15) OVER w, lag(amplitude, 16) OVER w, lag(amplitude, 17) OVER w, lag(amplitude, 18) OVER w, lag(amplitude, 19) OVER w, lag(amplitude, 20) OVER w, lag(amplitude, 21) OVER w, lag(amplitude, 22) OVER w, lag(amplitude, 23) OVER w, lag(amplitude, 24) OVER w, lag(amplitude, 25) OVER w, lag(amplitude, 26) OVER w, lag(amplitude, 27) OVER w, lag(amplitude, 28) OVER w, lag(amplitude, 29) OVER w, lag(amplitude, 30) OVER w] AS amplitude_lags,
       [lag(turnover, 1) OVER w, lag(turnover, 2) OVER w, lag(turnover, 3) OVER w, lag(turnover, 4) OVER w, lag(turnover, 5) OVER w, lag(turnover, 6) OVER w, lag(turnover, 7) OVER w, lag(turnover, 8) OVER w, lag(turnover, 9) OVER w, lag(turnover, 10) OVER w, lag(turnover, 11) OVER w, lag(turnover, 12) OVER w, lag(turnover, 13) OVER w, lag(turnover, 14) OVER w, lag(turnover, 15) OVER w, lag(turnover, 16) OVER w, lag(turnover, 17) OVER w, lag(turnover, 18) OVER w, lag(turnover, 19) OVER w, lag(turnover, 20) OVER w, lag(turnover, 21) OVER w, lag(turnover, 22) OVER w, lag(turnover, 23) OVER w, lag(turnover, 24) OVER w, lag(turnover, 25) OVER w, lag(turnover, 26) OVER w, lag(turnover, 27) OVER w, lag(turnover, 28) OVER w, lag(turnover, 29) OVER w, lag(turnover, 30) OVER w] AS turnover_lags
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
