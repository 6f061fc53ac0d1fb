-- Counts of kept left and right neighbours of every token
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
t AS (SELECT a, unnest(a) AS token, generate_subscripts(a, 1) AS pos FROM (SELECT CASE WHEN lower(replace(text, chr(304), 'i' || chr(775))) IS NULL THEN []::VARCHAR[] WHEN lower(replace(text, chr(304), 'i' || chr(775))) = '' THEN [''] WHEN rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' '), ' ') END AS a FROM lines)),
n AS (SELECT token, a[pos - 1] AS neighbour FROM t WHERE pos > 1 UNION ALL SELECT token, a[pos + 1] FROM t WHERE pos < len(a))
SELECT token, neighbour, count(*) AS count FROM n WHERE regexp_full_match(neighbour, '[a-z]{5,25}|[0-9]{2,12}') GROUP BY ALL
