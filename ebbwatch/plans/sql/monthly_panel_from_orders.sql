-- Orders per customer and month, idle months included.
WITH active AS (
    SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS date,
           sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS amount, count(*) AS placed
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT o_custkey, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM active
    GROUP BY o_custkey
)
SELECT o_custkey::VARCHAR AS customer_id, date,
       CASE WHEN placed IS NULL THEN 0 ELSE amount END AS transaction_amount,
       coalesce(placed, 0) AS order_count,
       date_diff(
           'month', max(date) FILTER (placed > 0) OVER (PARTITION BY o_custkey ORDER BY date), date
       )::INT AS idle_months
FROM months LEFT JOIN active USING (o_custkey, date)
