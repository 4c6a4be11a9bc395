-- Each raw row's calendar features and trailing means.
SELECT row_id, customer_id, date, quarter(date)::INT AS quarter, month(date)::INT AS month,
       avg(transaction_amount) OVER (history ROWS 2 PRECEDING) AS transaction_3m_avg,
       avg(transaction_amount) OVER (history ROWS 3 PRECEDING) AS transaction_4m_avg,
       avg(transaction_amount) OVER (history ROWS 4 PRECEDING) AS transaction_5m_avg,
       avg(transaction_amount) OVER (history ROWS 5 PRECEDING) AS transaction_6m_avg,
       avg(transaction_amount) OVER (history ROWS 6 PRECEDING) AS transaction_7m_avg
FROM ({{deliveries}})
WHERE customer_id IS NOT NULL AND date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY date, row_id)
