-- Each customer's most frequent plan in the enclosing statement's "history", the lowest on ties.
SELECT customer_id, plan_type AS usual_plan
FROM history
WHERE plan_type IS NOT NULL
GROUP BY customer_id, plan_type
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, plan_type) = 1
