-- Departures and comebacks per month and previous plan.
WITH pairs AS (
    SELECT date, churn, lag(churn) OVER history AS before, lag(plan_type) OVER history AS plan
    FROM ({{panel}})
    WHERE churn IN (0, 1)
    WINDOW history AS (PARTITION BY customer_id ORDER BY date)
)
SELECT date_trunc('month', date)::DATE AS month_start, coalesce(plan, 'Unknown') AS plan_type,
       count(*) FILTER (before = 0) AS active_before,
       count(*) FILTER (before = 0 AND churn = 1) AS departures,
       count(*) FILTER (before = 1) AS churned_before,
       count(*) FILTER (before = 1 AND churn = 0) AS comebacks,
       departures / nullif(active_before, 0) AS churn_rate
FROM pairs
WHERE before IS NOT NULL
GROUP BY 1, 2
