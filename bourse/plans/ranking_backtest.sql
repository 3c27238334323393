-- Next-day return of the members of each ranking's three best boards and of all stocks, and both compounded.
WITH r0 AS (
  SELECT run_date, regexp_replace(board_name, '[ 　]+$', '') AS name,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS score, written_at
  FROM rank_history),
rc AS (
  SELECT run_date, name, score, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, name ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM r0)
  WHERE rn = 1),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date ORDER BY score DESC NULLS LAST, name) AS INTEGER) AS rank FROM rc WHERE score IS NOT NULL),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
runs AS (
  SELECT run_date, (SELECT min(trade_date) FROM stock_daily WHERE trade_date > run_date) AS next_date
  FROM (SELECT DISTINCT run_date FROM rank_history)),
ret AS (
  SELECT r.run_date, a.symbol, b.close / a.close - 1 AS ret
  FROM runs r JOIN clean a ON a.trade_date = r.run_date JOIN clean b ON b.trade_date = r.next_date AND b.symbol = a.symbol
  WHERE a.close <> 0 AND b.close <> 0),
basket AS (
  SELECT DISTINCT k.run_date, m.symbol
  FROM rk k JOIN board_members m ON regexp_replace(m.board_name, '[ 　]+$', '') = k.name
  WHERE k.rank <= 3 AND m.in_date <= k.run_date AND (m.out_date IS NULL OR m.out_date > k.run_date)),
per AS (
  SELECT r.run_date, count(ret) FILTER (WHERE b.symbol IS NOT NULL) AS stocks,
         avg(ret) FILTER (WHERE b.symbol IS NOT NULL) AS basket_return, avg(ret) AS market_return
  FROM runs r LEFT JOIN ret ON ret.run_date = r.run_date LEFT JOIN basket b ON b.run_date = ret.run_date AND b.symbol = ret.symbol
  WHERE r.next_date IS NOT NULL GROUP BY r.run_date)
SELECT *, product(1 + coalesce(basket_return, 0)) OVER (ORDER BY run_date) AS basket_growth,
       product(1 + coalesce(market_return, 0)) OVER (ORDER BY run_date) AS market_growth
FROM per
