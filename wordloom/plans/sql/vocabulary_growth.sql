-- Distinct kept tokens first seen in each shard and the running vocabulary
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN lower(replace(text, chr(304), 'i' || chr(775))) IS NULL THEN []::VARCHAR[] WHEN lower(replace(text, chr(304), 'i' || chr(775))) = '' THEN [''] WHEN rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' '), ' ') END AS a FROM lines)
),
f AS (SELECT token, min(shard) AS shard FROM toks WHERE regexp_full_match(token, '[a-z]{5,25}|[0-9]{2,12}') GROUP BY token),
s AS (SELECT DISTINCT shard FROM lines),
g AS (SELECT s.shard, count(f.token) AS new_tokens FROM s LEFT JOIN f ON f.shard = s.shard GROUP BY s.shard)
SELECT shard AS through_shard, new_tokens, sum(new_tokens) OVER (ORDER BY shard) AS vocabulary FROM g
