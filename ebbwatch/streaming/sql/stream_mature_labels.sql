-- The panel rows whose outcome two rows later is known.
SELECT *, lead(date, 2) OVER history AS label_date, lead(churn, 2) OVER history AS churn_2m
FROM ({{panel}})
WINDOW history AS (PARTITION BY customer_id ORDER BY date)
QUALIFY churn_2m IN (0, 1)
