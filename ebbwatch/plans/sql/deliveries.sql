-- The raw monthly rows, with NaN and infinite amounts as null.
SELECT * REPLACE (
    CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS transaction_amount
)
FROM customer_months
