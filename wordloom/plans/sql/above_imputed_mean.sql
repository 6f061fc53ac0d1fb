-- Passengers above the mean age with missing ages counted as 23
-- DuckDB over views named after the tables.
WITH pax AS (SELECT DISTINCT ON (PassengerId) *, CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END AS LastName FROM passengers)
SELECT Name, Age, LastName FROM pax WHERE Age > (SELECT CAST(avg(coalesce(Age, 23)) AS FLOAT) FROM pax)
