-- Every export line below a header, typed, with the reason to reject it if there is one.
WITH typed AS (
    SELECT line_id,
           any_value(value) FILTER (column_name = 'customer_id') AS customer_id,
           any_value(value) FILTER (column_name = 'date') AS date_text,
           any_value(as_day) FILTER (column_name = 'date') AS date,
           any_value(value) FILTER (column_name = 'transaction_amount') AS amount_text,
           any_value(as_number) FILTER (column_name = 'transaction_amount') AS transaction_amount,
           any_value(value) FILTER (column_name = 'plan_type') AS plan_type,
           any_value(value) FILTER (column_name = 'churn') AS churn_text
    FROM ({{export_fields}})
    GROUP BY line_id
)
SELECT file_name, line_no, line_text, customer_id, date, transaction_amount, plan_type,
       try_cast(churn_text AS INT) AS churn,
       CASE WHEN typed.line_id IS NULL THEN 'malformed'
            WHEN customer_id IS NULL OR date_text IS NULL THEN 'missing_key'
            WHEN date IS NULL THEN 'bad_date'
            WHEN amount_text IS NOT NULL AND transaction_amount IS NULL THEN 'bad_amount'
            WHEN churn_text NOT IN ('0', '1') THEN 'bad_churn' END AS reason
FROM export_lines LEFT JOIN typed ON typed.line_id = export_lines.line_id
WHERE line_no <> 1
