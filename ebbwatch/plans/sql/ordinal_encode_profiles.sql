-- The profiles with a code for each text column of fewer than five values.
WITH cells AS (
    SELECT customer_id, name, value
    FROM customer_profiles UNPIVOT INCLUDE NULLS (
        value FOR name IN (segment, billing_cycle, pay_method, area, support_note)
    )
),
coded AS (
    SELECT customer_id, name,
           CASE WHEN value IS NULL THEN -1
                ELSE dense_rank() OVER (PARTITION BY name ORDER BY value NULLS LAST) - 1
           END::INT AS code
    FROM cells
    WHERE name IN (SELECT name FROM cells GROUP BY name HAVING count(DISTINCT value) < 5)
),
codes AS (
    SELECT customer_id,
           max(code) FILTER (name = 'segment') AS segment_code,
           max(code) FILTER (name = 'billing_cycle') AS billing_cycle_code,
           max(code) FILTER (name = 'pay_method') AS pay_method_code,
           max(code) FILTER (name = 'area') AS area_code,
           max(code) FILTER (name = 'support_note') AS support_note_code
    FROM coded
    GROUP BY customer_id
)
SELECT * FROM customer_profiles LEFT JOIN codes USING (customer_id)
