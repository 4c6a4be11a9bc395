-- The newest row of each customer and date.
SELECT customer_id, date, transaction_amount, plan_type, churn
FROM ({{deliveries}})
WHERE customer_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, date ORDER BY row_id DESC) = 1
