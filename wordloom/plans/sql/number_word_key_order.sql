-- Number-word pairs of the skipping rule in binary order of number:word
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS a FROM lines)
),
kept AS (SELECT * FROM toks WHERE regexp_full_match(token, '[a-zA-Z]+|[0-9]+')),
pairs AS (SELECT lag(token) OVER (ORDER BY line_id, pos) AS number, token AS word FROM kept),
c AS (SELECT number, word, count(*) AS count FROM pairs WHERE regexp_full_match(number, '[0-9]+') AND regexp_full_match(word, '[a-zA-Z]+') GROUP BY ALL)
SELECT number, word, count, row_number() OVER (ORDER BY number || ':' || word) AS position FROM c
