-- Customer dates with more than one raw row.
SELECT customer_id, date,
       count(*) AS row_count,
       count(DISTINCT (transaction_amount, plan_type, churn)) AS version_count,
       count(DISTINCT churn) > 1 AS churn_conflict,
       max(row_id) AS kept_row_id
FROM ({{deliveries}})
WHERE customer_id IS NOT NULL AND date IS NOT NULL
GROUP BY customer_id, date
HAVING count(*) > 1
