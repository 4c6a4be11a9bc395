-- The imported two-month model's score for the latest row of every updated customer.
WITH subjects AS MATERIALIZED (
    SELECT customer_id AS subject, 2 AS horizon, *
    FROM ({{refresh_features}})
    WHERE customer_id IN (SELECT customer_id FROM ({{deciding_updates}}))
    QUALIFY date = max(date) OVER (PARTITION BY customer_id)
)
SELECT customer_id, date AS last_date,
       1 / (1 + exp(-coalesce(sum(added), 0))) AS probability,
       (probability > 0.5)::INT AS prediction
FROM subjects LEFT JOIN ({{tree_paths}}) USING (subject)
GROUP BY customer_id, date
