-- Boards of both providers matched by normalised name.
WITH p AS (SELECT lower(regexp_replace(board_name, '^[ 　]+|[ 　]+$', '', 'g')) AS name_key, min(board_code) AS board_code FROM boards GROUP BY 1),
s AS (SELECT DISTINCT lower(regexp_replace(board_name, '^[ 　]+|[ 　]+$', '', 'g')) AS name_key FROM board_index_text)
SELECT coalesce(p.name_key, s.name_key) AS name_key, p.name_key IS NOT NULL AS in_primary,
       s.name_key IS NOT NULL AS in_second, p.board_code
FROM p FULL OUTER JOIN s ON p.name_key = s.name_key
