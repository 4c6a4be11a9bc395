-- The two-month feature table.
WITH history AS ({{panel}})
SELECT * EXCLUDE (churn_1m) FROM ({{history_features}})
