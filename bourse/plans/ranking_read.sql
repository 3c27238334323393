-- Latest run's ranking, best first.
WITH r0 AS (
  SELECT run_date, regexp_replace(board_name, '[ 　]+$', '') AS name,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS score, written_at
  FROM rank_history),
rc AS (
  SELECT run_date, name, score, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, name ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM r0)
  WHERE rn = 1),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date ORDER BY score DESC NULLS LAST, name) AS INTEGER) AS rank FROM rc)
SELECT rank, name, score FROM rk WHERE run_date = (SELECT max(run_date) FROM rank_history)
