-- Delivery statistics per corpus file
-- DuckDB over views named after the tables.
SELECT shard, file_name, count(*) AS rows, count(DISTINCT line_id) AS lines, count(*) - count(DISTINCT line_id) AS repeated_rows,
  count(DISTINCT CASE WHEN text IS NULL THEN line_id END) AS null_text, count(DISTINCT CASE WHEN article_id IS NULL THEN line_id END) AS stray_lines,
  min(exported_at) AS first_export, max(exported_at) AS last_export, max(line_no) AS max_line_no FROM corpus_lines GROUP BY shard, file_name
