-- Passengers and mean age per class and sex
-- DuckDB over views named after the tables.
WITH pax AS (SELECT DISTINCT ON (PassengerId) *, CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END AS LastName FROM passengers)
SELECT Pclass, Sex, count(*) AS passengers, count(Age) AS with_age, avg(Age) AS avg_age FROM pax GROUP BY Pclass, Sex
