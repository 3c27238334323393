-- Member stocks rising, falling and unchanged per board and day.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
m AS (SELECT regexp_replace(board_name, '[ 　]+$', '') AS board_name, symbol, in_date, out_date FROM board_members),
mv AS (
  SELECT DISTINCT m.board_name, c.trade_date, c.symbol, c.pct_change
  FROM clean c JOIN m ON c.symbol = m.symbol AND m.in_date <= c.trade_date AND (m.out_date IS NULL OR m.out_date > c.trade_date)
  WHERE c.pct_change IS NOT NULL)
SELECT board_name, trade_date,
       count(*) FILTER (WHERE pct_change > 0) AS advancers,
       count(*) FILTER (WHERE pct_change < 0) AS decliners,
       count(*) FILTER (WHERE pct_change = 0) AS unchanged
FROM mv GROUP BY board_name, trade_date
