-- The three largest contributions to each test row's two-month score.
WITH subjects AS MATERIALIZED (
    SELECT row_number() OVER () AS subject, 2 AS horizon, *
    FROM ({{preprocess_panel}})
    WHERE date >= DATE '2023-11-01'
),
credits AS (
    SELECT subject, credited AS feature, sum(added) AS contribution
    FROM ({{tree_paths}})
    WHERE credited IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, date,
       row_number() OVER (PARTITION BY subject ORDER BY abs(contribution) DESC, feature)::INT
           AS reason_rank,
       feature, contribution
FROM credits JOIN subjects USING (subject)
QUALIFY reason_rank <= 3
