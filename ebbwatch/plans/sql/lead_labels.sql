-- Each raw row's churn one and two rows later.
SELECT row_id, customer_id, date, churn,
       lead(churn, 1) OVER history AS churn_1m,
       lead(churn, 2) OVER history AS churn_2m,
       lead(date, 2) OVER history AS label_date_2m
FROM customer_months
WHERE customer_id IS NOT NULL AND date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY date, row_id)
