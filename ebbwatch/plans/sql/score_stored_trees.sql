-- Both imported models' scores for every prepared row.
WITH subjects AS MATERIALIZED (
    SELECT row_number() OVER () AS subject, *
    FROM (SELECT *, unnest([1, 2]) AS horizon FROM ({{preprocess_panel}}))
),
margins AS (
    SELECT customer_id, date,
           coalesce(sum(margin) FILTER (horizon = 1), 0) AS one_month,
           coalesce(sum(margin) FILTER (horizon = 2), 0) AS two_months
    FROM subjects
    LEFT JOIN (SELECT subject, sum(added) AS margin FROM ({{tree_paths}}) GROUP BY ALL)
        USING (subject)
    GROUP BY customer_id, date
)
SELECT customer_id, date,
       1 / (1 + exp(-one_month)) AS probability_1m, (one_month > 0)::INT AS prediction_1m,
       1 / (1 + exp(-two_months)) AS probability_2m, (two_months > 0)::INT AS prediction_2m
FROM margins
