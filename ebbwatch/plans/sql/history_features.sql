-- Labels and features of the panel that the enclosing statement names "history".
WITH codes AS ({{plan_codes}}),
filled AS (
    SELECT customer_id, date, churn,
           coalesce(transaction_amount, CASE WHEN plan_type IS NOT NULL
               THEN avg(transaction_amount) OVER (PARTITION BY customer_id, plan_type)
           END) AS amount,
           coalesce(plan_type, usual_plan, 'Unknown') AS plan
    FROM history LEFT JOIN ({{usual_plans}}) USING (customer_id)
),
coded AS (
    SELECT filled.*, CASE WHEN (SELECT count(*) FROM codes) < 5 THEN coalesce(code, -1) END AS code
    FROM filled LEFT JOIN codes USING (plan)
),
modes AS (
    SELECT customer_id, code AS plan_type_mode
    FROM coded
    GROUP BY customer_id, code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, code) = 1
)
SELECT customer_id, date, amount AS transaction_amount, code AS plan_type, churn,
       lead(churn, 1) OVER by_date AS churn_1m,
       lead(churn, 2) OVER by_date AS churn_2m,
       quarter(date)::INT AS quarter,
       month(date)::INT AS month,
       avg(amount) OVER (by_date ROWS 2 PRECEDING) AS transaction_3m_avg,
       avg(amount) OVER (by_date ROWS 3 PRECEDING) AS transaction_4m_avg,
       avg(amount) OVER (by_date ROWS 4 PRECEDING) AS transaction_5m_avg,
       avg(amount) OVER (by_date ROWS 5 PRECEDING) AS transaction_6m_avg,
       avg(amount) OVER (by_date ROWS 6 PRECEDING) AS transaction_7m_avg,
       plan_type_mode,
       count(*) FILTER (code = 0) OVER customer AS plan_0_months,
       count(*) FILTER (code = 1) OVER customer AS plan_1_months,
       count(*) FILTER (code = 2) OVER customer AS plan_2_months,
       count(*) FILTER (code = 3) OVER customer AS plan_3_months
FROM coded JOIN modes USING (customer_id)
WINDOW customer AS (PARTITION BY customer_id), by_date AS (PARTITION BY customer_id ORDER BY date)
