-- The latest revision of every article
-- DuckDB over views named after the tables.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revised_at DESC) AS rn FROM articles) WHERE rn = 1)
SELECT article_id, title, url, shard, file_name, category, is_redirect, revised_at, exported_at FROM latest
