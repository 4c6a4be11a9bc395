-- Confusion counts by whether the customer had already left when scored.
SELECT horizon,
       CASE churn WHEN 0 THEN 'active' WHEN 1 THEN 'churned' ELSE 'unknown' END AS customer_state,
       {{confusion_columns}},
       avg(label) AS label_rate
FROM ({{labelled_scores}})
GROUP BY 1, 2
