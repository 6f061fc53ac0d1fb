-- The passenger rows as read back from CSV
-- DuckDB over views named after the tables.
SELECT * FROM passengers
