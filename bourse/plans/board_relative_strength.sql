-- Board percent change against the equal-weighted change of all stocks that day, ranked per day.
WITH sclean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
bclean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board_name, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM board_daily) WHERE rn = 1),
market AS (SELECT trade_date, avg(pct_change) AS market_pct FROM sclean WHERE pct_change IS NOT NULL GROUP BY trade_date),
j AS (SELECT b.board_name, b.trade_date, b.pct_change AS board_pct, m.market_pct, b.pct_change - m.market_pct AS relative
      FROM bclean b LEFT JOIN market m ON b.trade_date = m.trade_date)
SELECT board_name, trade_date, board_pct, market_pct, relative,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY relative DESC NULLS LAST, board_name) AS INTEGER) AS rank
FROM j
