-- Rank per run, rank on the previous run date and the change.
WITH r0 AS (
  SELECT run_date, regexp_replace(board_name, '[ 　]+$', '') AS name,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS score, written_at
  FROM rank_history),
rc AS (
  SELECT run_date, name, score, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, name ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM r0)
  WHERE rn = 1),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date ORDER BY score DESC NULLS LAST, name) AS INTEGER) AS rank FROM rc),
dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date FROM (SELECT DISTINCT run_date FROM rk))
SELECT k.run_date, k.name, k.rank, p.rank AS prev_rank, CAST(p.rank - k.rank AS INTEGER) AS change
FROM rk k JOIN dates d ON k.run_date = d.run_date
LEFT JOIN rk p ON p.run_date = d.prev_date AND p.name = k.name
