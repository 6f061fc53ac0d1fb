-- Survival by class, sex and port with all subtotals
-- DuckDB over views named after the tables.
WITH p AS (SELECT DISTINCT ON (PassengerId) * FROM passengers),
g AS (SELECT concat_ws(',', CASE WHEN grouping(Pclass) = 0 THEN 'Pclass' END, CASE WHEN grouping(Sex) = 0 THEN 'Sex' END, CASE WHEN grouping(Embarked) = 0 THEN 'Embarked' END) AS names,
  Pclass, Sex, Embarked, count(*) AS passengers, count(*) FILTER (Survived = 1) AS survivors FROM p GROUP BY CUBE (Pclass, Sex, Embarked))
SELECT CASE WHEN names = '' THEN 'all' ELSE names END AS grouped_by, Pclass, Sex, Embarked, passengers, survivors, survivors / passengers AS survival_rate FROM g
