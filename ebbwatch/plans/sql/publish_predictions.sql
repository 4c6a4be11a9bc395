-- The prepared test rows that have a two-month score, with prediction and verdict.
SELECT prepared.*, prediction, max(prediction) OVER (PARTITION BY customer_id) AS final_prediction
FROM ({{preprocess_panel}}) prepared JOIN ({{current_scores}}) USING (customer_id, date)
WHERE horizon = 2 AND date >= DATE '2023-11-01'
