-- The survival curve of each joining month.
WITH lifetimes AS (
    SELECT date_trunc('month', min(date))::DATE AS cohort_month,
           min(date) FILTER (churn = 1) AS departure,
           date_diff('month', cohort_month,
                     date_trunc('month', coalesce(departure, max(date)))) AS duration
    FROM ({{panel}})
    GROUP BY customer_id
),
steps AS (
    SELECT cohort_month, tenure, count(*) AS at_risk,
           count(departure) FILTER (tenure = duration) AS churned
    FROM (SELECT *, unnest(range(duration + 1))::INT AS tenure FROM lifetimes)
    GROUP BY cohort_month, tenure
)
SELECT *,
       product(1 - churned / at_risk) OVER (PARTITION BY cohort_month ORDER BY tenure) AS survival
FROM steps
