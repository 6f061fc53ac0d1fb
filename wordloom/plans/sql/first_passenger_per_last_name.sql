-- First passenger of every last name
-- DuckDB over views named after the tables.
WITH pax AS (SELECT DISTINCT ON (PassengerId) *, CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END AS LastName FROM passengers)
SELECT LastName, PassengerId, Name, Age
FROM (SELECT *, row_number() OVER (PARTITION BY LastName ORDER BY PassengerId) AS rn FROM pax)
WHERE rn = 1
