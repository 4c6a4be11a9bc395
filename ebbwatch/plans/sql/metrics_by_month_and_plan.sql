-- Confusion counts per horizon, month and plan.
SELECT horizon, date_trunc('month', date)::DATE AS month_start,
       coalesce(plan_type, 'Unknown') AS plan_type, {{confusion_columns}}
FROM ({{labelled_scores}})
GROUP BY 1, 2, 3
