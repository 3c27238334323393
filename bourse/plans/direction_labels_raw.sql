-- Next-day direction of each board bar from raw closes.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY board_name, trade_date ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, amount DESC NULLS LAST, amplitude DESC NULLS LAST,
        pct_change DESC NULLS LAST, change_amt DESC NULLS LAST, turnover DESC NULLS LAST) AS rn
    FROM board_daily) WHERE rn = 1),
s AS (SELECT board_name, trade_date, close, lag(close) OVER (PARTITION BY board_name ORDER BY trade_date) AS prev FROM clean),
q AS (SELECT board_name, quantile_cont(close, [0.25, 0.5, 0.75]) AS qc, quantile_cont(prev, [0.25, 0.5, 0.75]) AS qp FROM s GROUP BY board_name),
z AS (SELECT s.board_name, s.trade_date, s.close, s.prev, (s.close - q.qc[2]) / CASE WHEN q.qc[3] = q.qc[1] THEN 1 ELSE q.qc[3] - q.qc[1] END AS sc, (s.prev - q.qp[2]) / CASE WHEN q.qp[3] = q.qp[1] THEN 1 ELSE q.qp[3] - q.qp[1] END AS sp
      FROM s JOIN q ON s.board_name = q.board_name),
f AS (SELECT board_name, trade_date,
        CASE WHEN close IS NULL OR prev IS NULL THEN 0
            WHEN close = 0 THEN CASE WHEN close > prev THEN 1 ELSE 0 END
            WHEN (close - prev) / close >= 0 AND NOT isnan((close - prev) / close) THEN 1 ELSE 0 END AS f_raw,
        CASE WHEN sc IS NULL OR sp IS NULL THEN 0
            WHEN sc = 0 THEN CASE WHEN sc > sp THEN 1 ELSE 0 END
            WHEN (sc - sp) / sc >= 0 AND NOT isnan((sc - sp) / sc) THEN 1 ELSE 0 END AS f_scaled
      FROM z),
l AS (SELECT board_name, trade_date, f_raw,
        CAST(lead(f_raw) OVER (PARTITION BY board_name ORDER BY trade_date) AS INTEGER) AS y_raw,
        CAST(lead(f_scaled) OVER (PARTITION BY board_name ORDER BY trade_date) AS INTEGER) AS y_scaled
      FROM f)
SELECT board_name, trade_date, y_raw AS y FROM l
