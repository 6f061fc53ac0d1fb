-- One row per line with text
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines)
SELECT line_id, shard, file_name, line_no, article_id, text, exported_at FROM lines WHERE text IS NOT NULL
