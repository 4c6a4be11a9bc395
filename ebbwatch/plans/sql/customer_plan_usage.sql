-- Rows, dates and mean spend per customer and plan.
SELECT customer_id, plan_type,
       count(*) AS row_count,
       count(DISTINCT date) AS date_count,
       avg(transaction_amount) AS mean_amount,
       row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, plan_type) = 1 AS is_mode
FROM ({{deliveries}})
WHERE customer_id IS NOT NULL AND plan_type IS NOT NULL
GROUP BY customer_id, plan_type
