-- Each score's prediction against that of the customer's previous score.
SELECT horizon, date_trunc('month', later.date)::DATE AS month_start,
       count(*) AS score_count,
       count(*) FILTER (earlier.prediction = 0 AND later.prediction = 1) AS raised,
       count(*) FILTER (earlier.prediction = 1 AND later.prediction = 1) AS kept,
       count(*) FILTER (earlier.prediction = 1 AND later.prediction = 0) AS withdrawn,
       avg(later.prediction) FILTER (earlier.prediction = 1) AS kept_share
FROM ({{current_scores}}) AS later
ASOF JOIN (SELECT * REPLACE (date + 1 AS date) FROM ({{current_scores}})) AS earlier
    USING (horizon, customer_id, date)
GROUP BY horizon, month_start
