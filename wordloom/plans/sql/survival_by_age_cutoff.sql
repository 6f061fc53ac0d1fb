-- Survival above every age against survival at or below it
-- DuckDB over views named after the tables.
WITH p AS (SELECT DISTINCT ON (PassengerId) Age, Survived FROM passengers WHERE Age IS NOT NULL),
c AS (SELECT DISTINCT Age AS cutoff FROM p),
n AS (SELECT cutoff, count(*) FILTER (Age > cutoff) AS older, count(*) FILTER (Age > cutoff AND Survived = 1) AS older_survivors,
  count(*) FILTER (Age <= cutoff) AS others, count(*) FILTER (Age <= cutoff AND Survived = 1) AS others_survivors FROM c, p GROUP BY cutoff)
SELECT cutoff, older, older_survivors, older_survivors / nullif(older, 0) AS older_survival_rate,
  others, others_survivors, others_survivors / others AS others_survival_rate, older_survival_rate - others_survival_rate AS rate_difference
FROM n
