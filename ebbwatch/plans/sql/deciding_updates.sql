-- The newest update of each customer and date.
SELECT * REPLACE (
    CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS transaction_amount
)
FROM month_updates
WHERE customer_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, date ORDER BY update_id DESC) = 1
