-- The rank of each plan that the panel has after filling.
WITH panel AS ({{panel}}),
plans AS (
    SELECT plan_type AS plan FROM panel WHERE plan_type IS NOT NULL
    UNION
    SELECT 'Unknown' FROM panel GROUP BY customer_id HAVING count(plan_type) = 0
)
SELECT plan, (row_number() OVER (ORDER BY plan) - 1)::INT AS code
FROM plans
