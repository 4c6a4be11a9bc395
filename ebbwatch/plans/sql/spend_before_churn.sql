-- Spend by calendar months before the first churn.
WITH panel AS ({{panel}}),
departures AS (SELECT customer_id, min(date) AS departure FROM panel WHERE churn = 1 GROUP BY ALL)
SELECT date_diff('month', date_trunc('month', date), date_trunc('month', departure))::INT
           AS months_before,
       count(*) AS row_count,
       avg(transaction_amount) AS mean_amount,
       median(transaction_amount) AS median_amount,
       avg((transaction_amount = 0)::INT) AS zero_share
FROM panel JOIN departures USING (customer_id)
WHERE date <= departure AND transaction_amount IS NOT NULL
GROUP BY months_before
