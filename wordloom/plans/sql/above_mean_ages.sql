-- Distinct last name and age pairs above the mean age
-- DuckDB over views named after the tables.
WITH pax AS (SELECT DISTINCT ON (PassengerId) *, CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END AS LastName FROM passengers)
SELECT DISTINCT LastName, Age, (SELECT avg(Age) FROM pax) AS AverageAge FROM pax WHERE Age > (SELECT avg(Age) FROM pax) ORDER BY LastName
