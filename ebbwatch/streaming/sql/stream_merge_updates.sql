-- The panel after the updates, with the update that set each row.
SELECT merged.* EXCLUDE (origin), update_id AS last_update_id
FROM ({{merge_month_updates}}) merged LEFT JOIN ({{deciding_updates}}) USING (customer_id, date)
