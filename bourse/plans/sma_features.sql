-- Mean of each metric over the N rows before the current one (all N present and non-null).
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1)
SELECT symbol, trade_date,
       CASE WHEN count(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS open_SMA_5,
       CASE WHEN count(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS open_SMA_10,
       CASE WHEN count(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS open_SMA_15,
       CASE WHEN count(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS open_SMA_20,
       CASE WHEN count(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS open_SMA_25,
       CASE WHEN count(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS open_SMA_30,
       CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS high_SMA_5,
       CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS high_SMA_10,
       CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS high_SMA_15,
       CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS high_SMA_20,
       CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS high_SMA_25,
       CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS high_SMA_30,
       CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS close_SMA_5,
       CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS close_SMA_10,
       CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS close_SMA_15,
       CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS close_SMA_20,
       CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS close_SMA_25,
       CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS close_SMA_30,
       CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS low_SMA_5,
       CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS low_SMA_10,
       CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS low_SMA_15,
       CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS low_SMA_20,
       CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS low_SMA_25,
       CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS low_SMA_30,
       CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS volume_SMA_5,
       CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS volume_SMA_10,
       CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS volume_SMA_15,
       CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS volume_SMA_20,
       CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS volume_SMA_25,
       CASE WHEN count(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS volume_SMA_30,
       CASE WHEN count(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS amount_SMA_5,
       CASE WHEN count(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS amount_SMA_10,
       CASE WHEN count(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS amount_SMA_15,
       CASE WHEN count(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS amount_SMA_20,
       CASE WHEN count(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS amount_SMA_25,
       CASE WHEN count(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(amount) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS amount_SMA_30,
       CASE WHEN count(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS amplitude_SMA_5,
       CASE WHEN count(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS amplitude_SMA_10,
       CASE WHEN count(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS amplitude_SMA_15,
       CASE WHEN count(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS amplitude_SMA_20,
       CASE WHEN count(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS amplitude_SMA_25,
       CASE WHEN count(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(amplitude) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS amplitude_SMA_30,
       CASE WHEN count(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS turnover_SMA_5,
       CASE WHEN count(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS turnover_SMA_10,
       CASE WHEN count(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS turnover_SMA_15,
       CASE WHEN count(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN avg(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS turnover_SMA_20,
       CASE WHEN count(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) = 25 THEN avg(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) END AS turnover_SMA_25,
       CASE WHEN count(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(turnover) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS turnover_SMA_30
FROM clean
