-- The typed rows of the acceptable export lines.
SELECT file_name, customer_id, date, transaction_amount, plan_type, churn
FROM ({{judged_export_lines}})
WHERE reason IS NULL
