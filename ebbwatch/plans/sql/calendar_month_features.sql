-- Labels and trailing means by calendar month.
WITH months AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month_start, transaction_amount, churn
    FROM ({{deliveries}})
    WHERE customer_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month_start ORDER BY date DESC, row_id DESC
    ) = 1
),
neighbours AS (
    SELECT this.*, other.transaction_amount AS other_amount, other.churn AS other_churn,
           date_diff('month', this.month_start, other.month_start) AS ahead
    FROM months this JOIN months other USING (customer_id)
)
SELECT customer_id, month_start, transaction_amount, churn,
       max(other_churn) FILTER (ahead = 1) AS churn_1m,
       max(other_churn) FILTER (ahead = 2) AS churn_2m,
       avg(other_amount) FILTER (ahead BETWEEN -2 AND 0) AS transaction_3m_avg,
       avg(other_amount) FILTER (ahead BETWEEN -3 AND 0) AS transaction_4m_avg,
       avg(other_amount) FILTER (ahead BETWEEN -4 AND 0) AS transaction_5m_avg,
       avg(other_amount) FILTER (ahead BETWEEN -5 AND 0) AS transaction_6m_avg,
       avg(other_amount) FILTER (ahead BETWEEN -6 AND 0) AS transaction_7m_avg
FROM neighbours
GROUP BY ALL
