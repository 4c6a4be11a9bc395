-- Each score's prediction with its customer's verdict.
SELECT horizon, customer_id, date, prediction,
       max(prediction) OVER (PARTITION BY horizon, customer_id) AS final_prediction
FROM ({{current_scores}})
