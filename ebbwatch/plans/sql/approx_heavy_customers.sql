-- Customers with at least one percent of the rows.
SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM customer_months
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY estimated_rows * 100 >= total_rows
