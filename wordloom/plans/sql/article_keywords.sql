-- The ten kept tokens with the highest count * ln(N / articles) of each article
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN lower(replace(text, chr(304), 'i' || chr(775))) IS NULL THEN []::VARCHAR[] WHEN lower(replace(text, chr(304), 'i' || chr(775))) = '' THEN [''] WHEN rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' '), ' ') END AS a FROM lines)
),
c AS (SELECT article_id, token, count(*) AS count FROM toks WHERE article_id IS NOT NULL AND regexp_full_match(token, '[a-z]{5,25}|[0-9]{2,12}') GROUP BY ALL),
s AS (SELECT c.*, count(*) OVER (PARTITION BY token) AS articles FROM c),
r AS (SELECT *, round(count * ln((SELECT count(DISTINCT article_id) FROM lines) / articles), 6) AS score FROM s),
t AS (SELECT DISTINCT ON (article_id) article_id, title FROM articles ORDER BY article_id, revised_at DESC),
k AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, token) AS rank FROM r)
SELECT k.article_id, title, rank, token, count, articles, score FROM k LEFT JOIN t USING (article_id) WHERE rank <= 10
