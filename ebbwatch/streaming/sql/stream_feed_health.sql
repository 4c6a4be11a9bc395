-- The change feed's counts by day of change.
SELECT changed_at::DATE AS change_day,
       count(*) AS deliveries,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (is_deleted) AS deletions,
       count(DISTINCT update_id) FILTER (customer_id IS NULL OR date IS NULL) AS missing_keys,
       count(DISTINCT update_id) FILTER (
           NOT is_deleted AND NOT coalesce(isfinite(transaction_amount), false)
       ) AS missing_amounts,
       count(DISTINCT update_id) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS late_updates
FROM month_updates
GROUP BY change_day
