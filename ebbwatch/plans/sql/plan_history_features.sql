-- Each raw row's plan code, with its customer's commonest code and dates per code.
WITH history AS (SELECT * FROM customer_months WHERE customer_id IS NOT NULL),
filled AS (
    SELECT row_id, customer_id, date, coalesce(plan_type, usual_plan, 'Unknown') AS plan
    FROM history LEFT JOIN ({{usual_plans}}) USING (customer_id)
),
coded AS (
    SELECT row_id, customer_id, date,
           CASE WHEN (SELECT count(DISTINCT plan) FROM filled) < 5
                THEN (dense_rank() OVER (ORDER BY plan) - 1)::INT END AS plan_type
    FROM filled
),
modes AS (
    SELECT customer_id, plan_type AS plan_type_mode
    FROM coded
    GROUP BY customer_id, plan_type
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, plan_type) = 1
),
months AS (
    SELECT customer_id,
           count(DISTINCT date) FILTER (plan_type = 0) AS plan_0_months,
           count(DISTINCT date) FILTER (plan_type = 1) AS plan_1_months,
           count(DISTINCT date) FILTER (plan_type = 2) AS plan_2_months,
           count(DISTINCT date) FILTER (plan_type = 3) AS plan_3_months
    FROM coded
    GROUP BY customer_id
)
SELECT * FROM coded JOIN modes USING (customer_id) JOIN months USING (customer_id)
