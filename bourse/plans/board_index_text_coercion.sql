-- Second provider's text quotes as typed rows, one per (normalised name, day).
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
SELECT * FROM q
