-- Each customer's verdict per horizon.
SELECT horizon, customer_id,
       count(*) AS scored_dates,
       count(*) FILTER (prediction = 1) AS flagged_dates,
       min(date) FILTER (prediction = 1) AS first_flagged,
       max(probability) AS risk,
       max(prediction) AS final_prediction
FROM ({{current_scores}})
GROUP BY horizon, customer_id
