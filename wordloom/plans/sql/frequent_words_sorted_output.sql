-- Words reaching 1000 occurrences in binary order
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS a FROM lines)
),
words AS (SELECT * FROM toks WHERE regexp_full_match(token, '[a-zA-Z]+'))
, c AS (SELECT token, count(*) AS count FROM words GROUP BY token HAVING count(*) >= 1000)
SELECT token, count, row_number() OVER (ORDER BY token) AS position FROM c
