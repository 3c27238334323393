-- Members of each board on the latest in_date, with the start of membership.
WITH m AS (SELECT regexp_replace(board_name, '[ 　]+$', '') AS board_name, symbol, in_date, out_date FROM board_members),
d AS (SELECT max(in_date) AS day FROM board_members)
SELECT board_name, symbol, min(in_date) AS since
FROM m, d WHERE in_date <= day AND (out_date IS NULL OR out_date > day)
GROUP BY board_name, symbol
