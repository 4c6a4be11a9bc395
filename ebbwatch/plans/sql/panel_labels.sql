-- Every panel row once per horizon, with the churn that many rows later.
WITH panel AS ({{panel}})
SELECT 1 AS horizon, *, lead(churn, 1) OVER (PARTITION BY customer_id ORDER BY date) AS label
FROM panel
UNION ALL
SELECT 2, *, lead(churn, 2) OVER (PARTITION BY customer_id ORDER BY date)
FROM panel
