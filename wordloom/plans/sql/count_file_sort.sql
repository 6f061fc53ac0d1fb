-- Valid count lines of each run by ascending count
-- DuckDB over views named after the tables.
WITH p AS (SELECT *, regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f FROM count_lines),
v AS (SELECT run, part_file, line_no, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS count FROM p
  WHERE value <> '' AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT run, key, count, row_number() OVER (PARTITION BY run ORDER BY count, key DESC) AS position FROM v
