-- Per member stock of the top three boards: boards holding it, bars, latest bar date.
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
top AS (SELECT rank AS board_rank, name AS board_name FROM rk WHERE run_date = (SELECT max(run_date) FROM rank_history) AND rank <= 3),
cons AS (
  SELECT DISTINCT t.board_rank, t.board_name, m.symbol
  FROM board_members m JOIN top t ON regexp_replace(m.board_name, '[ 　]+$', '') = t.board_name
  WHERE m.out_date IS NULL), clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
h AS (SELECT symbol, count(*) AS bars, max(trade_date) AS latest_date FROM clean GROUP BY symbol)
SELECT c.symbol, CAST(count(*) AS INTEGER) AS boards, coalesce(any_value(h.bars), 0) AS bars, any_value(h.latest_date) AS latest_date
FROM cons c LEFT JOIN h ON c.symbol = h.symbol GROUP BY c.symbol
