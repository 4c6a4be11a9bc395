-- Each raw row with its amount and plan filled.
WITH history AS ({{deliveries}}),
means AS (
    SELECT customer_id, plan_type, avg(transaction_amount) AS mean FROM history GROUP BY ALL
)
SELECT row_id, customer_id, date,
       coalesce(history.transaction_amount, mean) AS transaction_amount,
       coalesce(history.plan_type, usual_plan,
                CASE WHEN customer_id IS NOT NULL THEN 'Unknown' END) AS plan_type,
       CASE WHEN customer_id IS NOT NULL AND history.plan_type IS NOT NULL
            THEN coalesce(history.transaction_amount, mean) END AS keyed_amount
FROM history
LEFT JOIN means USING (customer_id, plan_type)
LEFT JOIN ({{usual_plans}}) USING (customer_id)
