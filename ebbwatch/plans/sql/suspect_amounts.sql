-- Amounts of at least a hundred times the customer's median positive amount.
WITH usual AS (
    SELECT customer_id, median(transaction_amount) AS usual_amount
    FROM ({{panel}})
    WHERE transaction_amount > 0
    GROUP BY customer_id
)
SELECT customer_id, date, transaction_amount, usual_amount
FROM ({{panel}}) JOIN usual USING (customer_id)
WHERE transaction_amount >= 100 * usual_amount
