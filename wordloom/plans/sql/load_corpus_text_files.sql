-- Corpus lines as read back from text files
-- DuckDB over views named after the tables.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines)
SELECT shard, file_name, line_no, coalesce(text, '') AS text FROM lines
