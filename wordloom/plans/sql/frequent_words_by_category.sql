-- Words per latest article category reaching 1000 occurrences
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS a FROM lines)
),
words AS (SELECT * FROM toks WHERE regexp_full_match(token, '[a-zA-Z]+'))
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revised_at DESC) AS rn FROM articles) WHERE rn = 1)
SELECT l.category, w.token, count(*) AS count FROM words w LEFT JOIN latest l ON l.article_id = w.article_id GROUP BY ALL HAVING count(*) >= 1000
