-- Each profile's positions in the one-hot vector of the larger categories.
WITH cells AS (
    SELECT customer_id, name, value
    FROM customer_profiles UNPIVOT (value FOR name IN (segment, billing_cycle, pay_method, area))
),
placed AS (
    SELECT customer_id,
           (dense_rank() OVER (
               ORDER BY list_position(['segment', 'billing_cycle', 'pay_method', 'area'], name),
                        value
           ) - 1)::INT AS place
    FROM cells
    WHERE name IN (SELECT name FROM cells GROUP BY name HAVING count(DISTINCT value) >= 5)
)
SELECT customer_id,
       (SELECT count(DISTINCT place) FROM placed)::INT AS vector_size,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions
FROM customer_profiles LEFT JOIN placed USING (customer_id)
GROUP BY customer_id
