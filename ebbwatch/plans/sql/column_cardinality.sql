-- Distinct and null counts of every text column.
WITH texts (table_name, column_name, cells) AS (
    SELECT 'customer_months', 'customer_id', list(customer_id) FROM customer_months
    UNION ALL
    SELECT 'customer_months', 'plan_type', list(plan_type) FROM customer_months
    UNION ALL
    SELECT 'month_updates', 'customer_id', list(customer_id) FROM month_updates
    UNION ALL
    SELECT 'month_updates', 'plan_type', list(plan_type) FROM month_updates
    UNION ALL
    SELECT 'customer_profiles', 'customer_id', list(customer_id) FROM customer_profiles
    UNION ALL
    SELECT 'customer_profiles', 'segment', list(segment) FROM customer_profiles
    UNION ALL
    SELECT 'customer_profiles', 'billing_cycle', list(billing_cycle) FROM customer_profiles
    UNION ALL
    SELECT 'customer_profiles', 'pay_method', list(pay_method) FROM customer_profiles
    UNION ALL
    SELECT 'customer_profiles', 'area', list(area) FROM customer_profiles
    UNION ALL
    SELECT 'customer_profiles', 'support_note', list(support_note) FROM customer_profiles
)
SELECT table_name, column_name,
       coalesce(len(list_distinct(cells)), 0) AS distinct_count,
       coalesce(len(cells) - list_count(cells), 0) AS null_count,
       distinct_count < 5 AND column_name <> 'customer_id' AS is_encodable
FROM texts
