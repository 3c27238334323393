-- A board row trains only when it and its 35 predecessors carry all eight metrics and a next row exists.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board_name, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM board_daily) WHERE rn = 1),
f AS (
  SELECT board_name, trade_date,
         sum(CASE WHEN open IS NOT NULL AND high IS NOT NULL AND close IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL AND amount IS NOT NULL AND amplitude IS NOT NULL AND turnover IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY board_name ORDER BY trade_date ROWS BETWEEN 35 PRECEDING AND CURRENT ROW) AS full_rows,
         lead(trade_date) OVER (PARTITION BY board_name ORDER BY trade_date) IS NOT NULL AS has_next
  FROM clean),
ctr AS (SELECT board_name, count(*) AS bars, count(*) FILTER (WHERE full_rows = 36 AND has_next) AS training_rows FROM f GROUP BY board_name)
SELECT board_name, bars, training_rows FROM ctr
