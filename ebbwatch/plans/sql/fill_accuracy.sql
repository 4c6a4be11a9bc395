-- Each known amount against guesses from the customer's other amounts on the same plan.
WITH known AS (
    SELECT * FROM ({{panel}})
    WHERE transaction_amount IS NOT NULL AND plan_type IS NOT NULL AND churn IN (0, 1)
),
guessed AS (
    SELECT plan_type, hidden.churn, hidden.transaction_amount AS amount,
           avg(other.transaction_amount) AS plan_mean,
           arg_max(other.transaction_amount, other.date) FILTER (other.date < hidden.date)
               AS previous_amount
    FROM known AS hidden JOIN known AS other USING (customer_id, plan_type)
    WHERE other.date <> hidden.date
    GROUP BY customer_id, hidden.date, plan_type, hidden.churn, amount
)
SELECT plan_type, churn,
       count(*) AS row_count,
       avg(amount) AS mean_amount,
       avg(plan_mean - amount) AS plan_mean_bias,
       avg(abs(plan_mean - amount)) AS plan_mean_error,
       avg(abs(previous_amount - amount)) AS previous_amount_error
FROM guessed
WHERE previous_amount IS NOT NULL
GROUP BY plan_type, churn
