-- Exact total per key of every run, and the same in 64 bits where it fits
-- DuckDB over views named after the tables.
WITH p AS (SELECT *, regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f FROM big_count_lines),
v AS (SELECT run, part_file, line_no, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS count FROM p
  WHERE value <> '' AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT run, key, sum(count::HUGEINT)::DECIMAL(38,0) AS total, TRY_CAST(sum(count::HUGEINT) AS BIGINT) AS count FROM v GROUP BY run, key
