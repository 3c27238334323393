-- 20-row return and its percent rank among the stocks of the day.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM stock_daily) WHERE rn = 1),
r AS (
  SELECT symbol, trade_date,
         CASE WHEN lag(close, 20) OVER w <> 0 THEN close / lag(close, 20) OVER w - 1 END AS ret_20
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
k AS (
  SELECT symbol, trade_date, ret_20,
         (SELECT count(*) FROM r r2 WHERE r2.trade_date = r.trade_date AND r2.ret_20 IS NOT NULL AND r2.ret_20 < r.ret_20) AS smaller,
         (SELECT count(*) FROM r r2 WHERE r2.trade_date = r.trade_date AND r2.ret_20 IS NOT NULL) AS n
  FROM r WHERE ret_20 IS NOT NULL)
SELECT symbol, trade_date, ret_20, CASE WHEN n = 1 THEN 0.0 ELSE smaller / (n - 1) END AS pct_rank FROM k
