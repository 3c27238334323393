-- Accuracy, F1 and AUC (over all pairs) of every past ranking against the boards' next closes.
WITH r0 AS (
  SELECT run_date, regexp_replace(board_name, '[ 　]+$', '') AS name,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS score, written_at
  FROM rank_history),
rc AS (
  SELECT run_date, name, score, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, name ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM r0)
  WHERE rn = 1),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board_name, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM board_daily) WHERE rn = 1),
s AS (SELECT board_name, trade_date, close, lead(close) OVER w AS nxt, lead(1) OVER w AS has_next
      FROM clean WINDOW w AS (PARTITION BY board_name ORDER BY trade_date)),
l AS (SELECT board_name, trade_date,
        CASE WHEN close IS NULL OR nxt IS NULL THEN 0
             WHEN nxt = 0 THEN CASE WHEN nxt > close THEN 1 ELSE 0 END
             WHEN (nxt - close) / nxt >= 0 AND NOT isnan((nxt - close) / nxt) THEN 1 ELSE 0 END AS y
      FROM s WHERE has_next = 1),
j AS (SELECT run_date, score, y, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS call
      FROM rc JOIN l ON l.board_name = rc.name AND l.trade_date = rc.run_date WHERE score IS NOT NULL),
a AS (SELECT p.run_date, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS auc
      FROM j p JOIN j n ON p.run_date = n.run_date AND p.y = 1 AND n.y = 0 GROUP BY p.run_date)
SELECT j.run_date, count(*) AS boards, CAST(sum(y) AS BIGINT) AS risers, avg(CAST(call = y AS INTEGER)) AS accuracy,
       CASE WHEN sum(call) + sum(y) > 0 THEN 2.0 * sum(call * y) / (sum(call) + sum(y)) ELSE 0.0 END AS f1, any_value(a.auc) AS auc
FROM j LEFT JOIN a ON a.run_date = j.run_date GROUP BY j.run_date
