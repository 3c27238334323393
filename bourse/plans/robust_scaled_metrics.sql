-- Bar metrics as (x - median) / IQR per stock, divisor 1 when the IQR is 0.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
q AS (SELECT symbol,
         quantile_cont(open, [0.25, 0.5, 0.75]) AS open_q,
         quantile_cont(high, [0.25, 0.5, 0.75]) AS high_q,
         quantile_cont(close, [0.25, 0.5, 0.75]) AS close_q,
         quantile_cont(low, [0.25, 0.5, 0.75]) AS low_q,
         quantile_cont(volume, [0.25, 0.5, 0.75]) AS volume_q,
         quantile_cont(amount, [0.25, 0.5, 0.75]) AS amount_q,
         quantile_cont(amplitude, [0.25, 0.5, 0.75]) AS amplitude_q,
         quantile_cont(turnover, [0.25, 0.5, 0.75]) AS turnover_q
      FROM clean GROUP BY symbol)
SELECT c.symbol, c.trade_date,
       (c.open - q.open_q[2]) / CASE WHEN q.open_q[3] = q.open_q[1] THEN 1 ELSE q.open_q[3] - q.open_q[1] END AS open,
       (c.high - q.high_q[2]) / CASE WHEN q.high_q[3] = q.high_q[1] THEN 1 ELSE q.high_q[3] - q.high_q[1] END AS high,
       (c.close - q.close_q[2]) / CASE WHEN q.close_q[3] = q.close_q[1] THEN 1 ELSE q.close_q[3] - q.close_q[1] END AS close,
       (c.low - q.low_q[2]) / CASE WHEN q.low_q[3] = q.low_q[1] THEN 1 ELSE q.low_q[3] - q.low_q[1] END AS low,
       (c.volume - q.volume_q[2]) / CASE WHEN q.volume_q[3] = q.volume_q[1] THEN 1 ELSE q.volume_q[3] - q.volume_q[1] END AS volume,
       (c.amount - q.amount_q[2]) / CASE WHEN q.amount_q[3] = q.amount_q[1] THEN 1 ELSE q.amount_q[3] - q.amount_q[1] END AS amount,
       (c.amplitude - q.amplitude_q[2]) / CASE WHEN q.amplitude_q[3] = q.amplitude_q[1] THEN 1 ELSE q.amplitude_q[3] - q.amplitude_q[1] END AS amplitude,
       (c.turnover - q.turnover_q[2]) / CASE WHEN q.turnover_q[3] = q.turnover_q[1] THEN 1 ELSE q.turnover_q[3] - q.turnover_q[1] END AS turnover
FROM clean c JOIN q ON c.symbol = q.symbol
