-- One row per field of every well-formed export line, with its readings as a number and a day.
WITH split AS (
    SELECT line_id, file_name,
           regexp_extract(
               line_text,
               '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 4) || '("(?:[^"]|"")*"|[^",]*)$',
               ['customer_id', 'date', 'transaction_amount', 'plan_type', 'churn']
           ) AS fields
    FROM export_lines
    WHERE line_no <> 1
      AND regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){4}')
),
unquoted AS (
    SELECT line_id, file_name, column_name,
           CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS text
    FROM (SELECT line_id, file_name, fields.* FROM split)
    UNPIVOT (raw FOR column_name IN (customer_id, date, transaction_amount, plan_type, churn))
)
SELECT line_id, file_name, column_name,
       CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN text END AS value,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
            THEN try_cast(text AS DATE) END AS as_day
FROM unquoted
