-- How many raw rows fail each check.
WITH judged AS (
    SELECT row_id,
           customer_id IS NULL AS null_customer,
           date IS NULL AS null_date,
           day(date) <> 1 AS not_month_start,
           customer_id IS NOT NULL AND date IS NOT NULL
               AND row_id < max(row_id) OVER (PARTITION BY customer_id, date) AS superseded,
           transaction_amount IS NULL AS missing_amount,
           plan_type IS NULL AS missing_plan,
           churn IS NULL OR churn NOT IN (0, 1) AS bad_churn
    FROM ({{deliveries}})
    -- A blank row keeps every check in the result when the table is empty.
    UNION ALL BY NAME SELECT NULL AS row_id
)
SELECT check_name,
       count(*) FILTER (fails) AS bad_rows,
       count(row_id) AS total_rows,
       min(row_id) FILTER (fails) AS first_row_id,
       count(*) FILTER (fails) = 0 AS passed
FROM judged UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY check_name
