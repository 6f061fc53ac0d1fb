-- Lines and kept tokens per article with its latest title
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN lower(replace(text, chr(304), 'i' || chr(775))) IS NULL THEN []::VARCHAR[] WHEN lower(replace(text, chr(304), 'i' || chr(775))) = '' THEN [''] WHEN rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' '), ' ') END AS a FROM lines)
),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revised_at DESC) AS rn FROM articles) WHERE rn = 1),
k AS (SELECT article_id, count(*) AS kept_tokens FROM toks WHERE regexp_full_match(token, '[a-z]{5,25}|[0-9]{2,12}') GROUP BY ALL),
n AS (SELECT article_id, count(*) AS lines FROM lines WHERE article_id IS NOT NULL GROUP BY ALL)
SELECT n.article_id, l.title, n.lines, coalesce(k.kept_tokens, 0) AS kept_tokens FROM n LEFT JOIN k USING (article_id) LEFT JOIN latest l USING (article_id)
