-- The current scores with a binary outcome, and the confusion cell that each falls in.
SELECT *, ['tn', 'fn', 'fp', 'tp'][1 + 2 * prediction + label] AS cell
FROM ({{current_scores}}) JOIN ({{panel_labels}}) USING (horizon, customer_id, date)
WHERE label IN (0, 1)
