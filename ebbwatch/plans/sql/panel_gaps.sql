-- Runs of missing months inside each history.
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month FROM ({{panel}})
),
steps AS (
    SELECT *, lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS previous FROM months
)
SELECT customer_id,
       (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
       (month - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', previous, month) - 1)::INT AS missing_months
FROM steps
WHERE date_diff('month', previous, month) > 1
