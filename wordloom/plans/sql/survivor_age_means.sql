-- Mean age of survivors and of non-survivors
-- DuckDB over views named after the tables.
WITH pax AS (SELECT DISTINCT ON (PassengerId) *, CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END AS LastName FROM passengers)
SELECT avg(CASE WHEN Survived = 1 THEN Age END) AS avg_age_survivors, avg(CASE WHEN Survived = 0 THEN Age END) AS avg_age_non_survivors FROM pax
