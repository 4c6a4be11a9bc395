-- Leavers by the months between their first flagged score and their first churn.
WITH departures AS (
    SELECT customer_id, min(date) AS departure FROM ({{panel}}) WHERE churn = 1 GROUP BY customer_id
),
warned AS (
    SELECT horizon, departure, min(date) FILTER (prediction = 1) AS first_warning
    FROM ({{current_scores}}) JOIN departures USING (customer_id)
    WHERE date < departure
    GROUP BY horizon, customer_id, departure
)
SELECT horizon,
       date_diff('month', date_trunc('month', first_warning), date_trunc('month', departure))::INT
           AS lead_months,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY horizon) AS share
FROM warned
GROUP BY horizon, lead_months
