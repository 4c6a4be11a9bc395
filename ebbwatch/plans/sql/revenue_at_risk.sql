-- Recent monthly spend of scored, still active customers, and the part they are expected to take.
WITH latest AS (
    SELECT customer_id, churn, coalesce(transaction_3m_avg, 0) AS spend, date
    FROM ({{preprocess_panel}})
    QUALIFY date = max(date) OVER (PARTITION BY customer_id)
),
history AS ({{panel}})
SELECT horizon, coalesce(plan_type, usual_plan, 'Unknown') AS plan_type,
       count(*) AS customers,
       sum(risk) AS expected_leavers,
       sum(spend) AS monthly_spend,
       sum(spend * risk) AS expected_loss
FROM latest
JOIN history USING (customer_id, date, churn)
JOIN ({{ranked_risks}}) USING (customer_id)
LEFT JOIN ({{usual_plans}}) USING (customer_id)
WHERE churn = 0
GROUP BY 1, 2
