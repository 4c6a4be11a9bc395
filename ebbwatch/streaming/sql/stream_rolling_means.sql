-- Each customer's latest row and trailing means.
SELECT customer_id, date AS last_date, transaction_amount, plan_type,
       avg(transaction_amount) OVER (history ROWS 2 PRECEDING) AS transaction_3m_avg,
       avg(transaction_amount) OVER (history ROWS 3 PRECEDING) AS transaction_4m_avg,
       avg(transaction_amount) OVER (history ROWS 4 PRECEDING) AS transaction_5m_avg,
       avg(transaction_amount) OVER (history ROWS 5 PRECEDING) AS transaction_6m_avg,
       avg(transaction_amount) OVER (history ROWS 6 PRECEDING) AS transaction_7m_avg
FROM ({{panel}})
WINDOW history AS (PARTITION BY customer_id ORDER BY date)
QUALIFY lead(date) OVER history IS NULL
