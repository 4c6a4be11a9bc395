-- The newest valid score of each horizon, customer and date.
SELECT horizon, customer_id, date, probability, (probability > 0.5)::INT AS prediction
FROM score_log
WHERE customer_id IS NOT NULL AND date IS NOT NULL
  AND horizon IN (1, 2) AND probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY horizon, customer_id, date ORDER BY score_id DESC) = 1
