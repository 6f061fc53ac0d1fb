-- Kept lower-cased tokens per UTC hour of export time
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT exported_at, unnest(a) AS token
  FROM (SELECT exported_at, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' '), ' ') END AS a FROM lines)
),
hours AS (SELECT date_trunc('hour', exported_at AT TIME ZONE 'UTC') AS h, token FROM toks WHERE regexp_full_match(token, '[a-z]{5,25}|[0-9]{2,12}'))
SELECT h AT TIME ZONE 'UTC' AS window_start, (h + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end, token, count(*) AS count
FROM hours GROUP BY h, token
