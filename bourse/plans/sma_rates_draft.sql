-- Trailing means of board close (5, 10, 15 rows) and five successive one-day changes of each.
WITH t AS (
  SELECT lower(regexp_replace(board_name, '^[ 　]+|[ 　]+$', '', 'g')) AS board_name, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE
            WHEN regexp_matches(trade_date, '^[0-9]{8}$') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date,
         CASE WHEN regexp_matches(trim(open), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(open) AS DOUBLE)
            WHEN regexp_matches(trim(open), '^[+-]?inf$') THEN CASE WHEN starts_with(trim(open), '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END AS open, CASE WHEN regexp_matches(trim(high), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(high) AS DOUBLE)
            WHEN regexp_matches(trim(high), '^[+-]?inf$') THEN CASE WHEN starts_with(trim(high), '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END AS high, CASE WHEN regexp_matches(trim(low), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(low) AS DOUBLE)
            WHEN regexp_matches(trim(low), '^[+-]?inf$') THEN CASE WHEN starts_with(trim(low), '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END AS low,
         CASE WHEN regexp_matches(trim(close), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(close) AS DOUBLE)
            WHEN regexp_matches(trim(close), '^[+-]?inf$') THEN CASE WHEN starts_with(trim(close), '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END AS close, CASE WHEN regexp_matches(trim(volume), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(volume) AS DOUBLE)
            WHEN regexp_matches(trim(volume), '^[+-]?inf$') THEN CASE WHEN starts_with(trim(volume), '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END AS volume, CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(amount) AS DOUBLE)
            WHEN regexp_matches(trim(amount), '^[+-]?inf$') THEN CASE WHEN starts_with(trim(amount), '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END AS amount
  FROM board_index_text),
q AS (
  SELECT board_name, trade_date, open, high, low, close, volume, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY board_name, trade_date ORDER BY close DESC NULLS LAST, open DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM t WHERE trade_date IS NOT NULL) WHERE rn = 1)
SELECT board_name, trade_date,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS SMA_5,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) END AS SMA_5_rate_1,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 3 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 3 PRECEDING) END AS SMA_5_rate_2,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 3 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 3 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND 4 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND 4 PRECEDING) END AS SMA_5_rate_3,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND 4 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND 4 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) END AS SMA_5_rate_4,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 6 PRECEDING) = 5 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 6 PRECEDING) END AS SMA_5_rate_5,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS SMA_10,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 11 PRECEDING AND 2 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 11 PRECEDING AND 2 PRECEDING) END AS SMA_10_rate_1,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 11 PRECEDING AND 2 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 11 PRECEDING AND 2 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 12 PRECEDING AND 3 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 12 PRECEDING AND 3 PRECEDING) END AS SMA_10_rate_2,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 12 PRECEDING AND 3 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 12 PRECEDING AND 3 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND 4 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND 4 PRECEDING) END AS SMA_10_rate_3,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND 4 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND 4 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 5 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 5 PRECEDING) END AS SMA_10_rate_4,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 5 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 5 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 6 PRECEDING) = 10 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 6 PRECEDING) END AS SMA_10_rate_5,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END AS SMA_15,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 16 PRECEDING AND 2 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 16 PRECEDING AND 2 PRECEDING) END AS SMA_15_rate_1,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 16 PRECEDING AND 2 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 16 PRECEDING AND 2 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 17 PRECEDING AND 3 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 17 PRECEDING AND 3 PRECEDING) END AS SMA_15_rate_2,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 17 PRECEDING AND 3 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 17 PRECEDING AND 3 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 18 PRECEDING AND 4 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 18 PRECEDING AND 4 PRECEDING) END AS SMA_15_rate_3,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 18 PRECEDING AND 4 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 18 PRECEDING AND 4 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 5 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 5 PRECEDING) END AS SMA_15_rate_4,
       CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 5 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 5 PRECEDING) END - CASE WHEN count(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 6 PRECEDING) = 15 THEN avg(close) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 6 PRECEDING) END AS SMA_15_rate_5
FROM q
