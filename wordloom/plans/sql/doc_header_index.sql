-- Article header lines parsed and checked against the article index
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
h AS (SELECT line_id, CAST(regexp_extract(text, '<doc id="([0-9]+)" url="([^"]*)" title="(.*)">', 1) AS BIGINT) AS article_id, regexp_extract(text, '<doc id="([0-9]+)" url="([^"]*)" title="(.*)">', 2) AS url, regexp_extract(text, '<doc id="([0-9]+)" url="([^"]*)" title="(.*)">', 3) AS title
  FROM lines WHERE regexp_full_match(text, '<doc id="([0-9]+)" url="([^"]*)" title="(.*)">'))
SELECT article_id, arg_min(url, line_id) AS url, arg_min(title, line_id) AS title, count(*) AS header_lines,
  article_id IN (SELECT article_id FROM articles) AS in_index FROM h GROUP BY article_id
