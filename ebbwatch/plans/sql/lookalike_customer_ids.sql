-- Ids that equal a more frequent id once ASCII case and outer spaces are ignored.
WITH spellings AS (
    SELECT customer_id, count(*) AS row_count,
           translate(
               trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS folded
    FROM customer_months
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, row_count,
       first_value(customer_id) OVER by_frequency AS likely_id,
       first_value(row_count) OVER by_frequency AS likely_id_rows
FROM spellings
WINDOW by_frequency AS (PARTITION BY folded ORDER BY row_count DESC, customer_id)
QUALIFY customer_id <> likely_id
