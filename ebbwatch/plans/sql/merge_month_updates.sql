-- The panel after the updates.
WITH panel AS ({{panel}}), deciding AS ({{deciding_updates}})
SELECT *, 'kept' AS origin
FROM panel ANTI JOIN deciding USING (customer_id, date)
UNION ALL
SELECT customer_id, date, deciding.transaction_amount, deciding.plan_type, deciding.churn,
       CASE WHEN panel.customer_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM deciding LEFT JOIN panel USING (customer_id, date)
WHERE NOT is_deleted
