-- Pairs of consecutive words reaching 1000 occurrences
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS a FROM lines)
),
kept AS (SELECT * FROM toks WHERE regexp_full_match(token, '[a-zA-Z]+')),
pairs AS (SELECT lag(token) OVER (ORDER BY line_id, pos) AS first_token, token AS second_token FROM kept)
SELECT first_token, second_token, count(*) AS count FROM pairs WHERE first_token IS NOT NULL GROUP BY ALL HAVING count(*) >= 1000
