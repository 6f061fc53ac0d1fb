-- Words reaching 1000 occurrences over each shard prefix
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END AS a FROM lines)
),
words AS (SELECT * FROM toks WHERE regexp_full_match(token, '[a-zA-Z]+'))
, shards AS (SELECT DISTINCT shard FROM lines),
c AS (SELECT shard, token, count(*) AS n FROM words GROUP BY ALL)
SELECT s.shard AS through_shard, c.token, sum(c.n) AS count FROM shards s JOIN c ON c.shard <= s.shard GROUP BY ALL HAVING sum(c.n) >= 1000
