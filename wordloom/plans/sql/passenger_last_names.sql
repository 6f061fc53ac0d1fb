-- Last name of every passenger
-- DuckDB over views named after the tables.
WITH pax AS (SELECT DISTINCT ON (PassengerId) *, CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END AS LastName FROM passengers)
SELECT PassengerId, Name, LastName FROM pax
