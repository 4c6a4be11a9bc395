-- Features from each row's own past.
WITH panel AS ({{panel}}),
filled AS (
    SELECT customer_id, date, churn,
           coalesce(transaction_amount, (
               SELECT avg(past.transaction_amount) FROM panel past
               WHERE past.customer_id = this.customer_id AND past.date <= this.date
                 AND past.plan_type = this.plan_type
           )) AS amount,
           coalesce(plan_type, (
               SELECT past.plan_type FROM panel past
               WHERE past.customer_id = this.customer_id AND past.date <= this.date
                 AND past.plan_type IS NOT NULL
               GROUP BY past.plan_type ORDER BY count(*) DESC, past.plan_type LIMIT 1
           ), 'Unknown') AS plan
    FROM panel this
)
SELECT customer_id, date, amount AS transaction_amount, plan AS plan_type, churn,
       lead(churn, 2) OVER history AS churn_2m,
       quarter(date)::INT AS quarter,
       month(date)::INT AS month,
       avg(amount) OVER (history ROWS 2 PRECEDING) AS transaction_3m_avg,
       avg(amount) OVER (history ROWS 3 PRECEDING) AS transaction_4m_avg,
       avg(amount) OVER (history ROWS 4 PRECEDING) AS transaction_5m_avg,
       avg(amount) OVER (history ROWS 5 PRECEDING) AS transaction_6m_avg,
       avg(amount) OVER (history ROWS 6 PRECEDING) AS transaction_7m_avg,
       (
           SELECT past.plan FROM filled past
           WHERE past.customer_id = this.customer_id AND past.date <= this.date
           GROUP BY past.plan ORDER BY count(*) DESC, past.plan LIMIT 1
       ) AS plan_type_mode,
       count(*) OVER history AS months_seen,
       count(*) OVER (PARTITION BY customer_id, plan ORDER BY date) AS months_on_plan
FROM filled this
WINDOW history AS (PARTITION BY customer_id ORDER BY date)
