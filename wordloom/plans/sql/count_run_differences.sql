-- Keys whose merged count changed from the previous run
-- DuckDB over views named after the tables.
WITH p AS (SELECT *, regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f FROM count_lines),
v AS (SELECT run, part_file, line_no, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS count FROM p
  WHERE value <> '' AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
, m AS (SELECT run, key, sum(count) AS count FROM v GROUP BY run, key),
r AS (SELECT run, lag(run) OVER (ORDER BY run) AS previous_run FROM (SELECT DISTINCT run FROM v)),
cur AS (SELECT r.run, r.previous_run, m.key, m.count FROM m JOIN r USING (run) WHERE r.previous_run IS NOT NULL),
prev AS (SELECT r.run, r.previous_run, m.key, m.count AS previous_count FROM r JOIN m ON m.run = r.previous_run)
SELECT coalesce(cur.run, prev.run) AS run, coalesce(cur.previous_run, prev.previous_run) AS previous_run, coalesce(cur.key, prev.key) AS key,
  prev.previous_count, cur.count FROM cur FULL OUTER JOIN prev ON cur.run = prev.run AND cur.key = prev.key
WHERE prev.previous_count IS DISTINCT FROM cur.count
