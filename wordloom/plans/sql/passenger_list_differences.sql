-- Names of lists A and B where a value is missing
-- DuckDB over views named after the tables.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LastName ORDER BY row_no) AS rn FROM passenger_lists WHERE source = 'A') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LastName ORDER BY row_no) AS rn FROM passenger_lists WHERE source = 'B') WHERE rn = 1),
j AS (SELECT coalesce(a.LastName, b.LastName) AS LastName, a.row_no AS a_row_no, a.Age AS a_Age, b.row_no AS b_row_no, b.Age AS b_Age
  FROM a FULL OUTER JOIN b ON a.LastName IS NOT DISTINCT FROM b.LastName)
SELECT * FROM j WHERE a_row_no IS NULL OR a_Age IS NULL OR b_row_no IS NULL OR b_Age IS NULL
