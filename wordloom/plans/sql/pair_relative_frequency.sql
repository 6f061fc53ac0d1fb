-- Share of each kept-token pair among pairs with the same first token
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
toks AS (
  SELECT line_id, shard, file_name, article_id, unnest(a) AS token, generate_subscripts(a, 1) AS pos
  FROM (SELECT line_id, shard, file_name, article_id, CASE WHEN lower(replace(text, chr(304), 'i' || chr(775))) IS NULL THEN []::VARCHAR[] WHEN lower(replace(text, chr(304), 'i' || chr(775))) = '' THEN [''] WHEN rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(replace(text, chr(304), 'i' || chr(775))), ' '), ' ') END AS a FROM lines)
),
kept AS (SELECT * FROM toks WHERE regexp_full_match(token, '[a-z]{5,25}|[0-9]{2,12}')),
pairs AS (SELECT lag(token) OVER (ORDER BY line_id, pos) AS first_token, token AS second_token FROM kept)
, counts AS (SELECT first_token, second_token, count(*) AS count FROM pairs WHERE first_token IS NOT NULL GROUP BY ALL)
SELECT first_token, second_token, count, count / sum(count) OVER (PARTITION BY first_token) AS relative_frequency FROM counts
