-- Confusion counts of the scores whose outcome has come on the change feed.
WITH cells AS (
    SELECT horizon, scores.date, ['tn', 'fn', 'fp', 'tp'][1 + 2 * prediction + churn] AS cell
    FROM ({{current_scores}}) scores
    JOIN ({{deciding_updates}}) outcomes
        ON outcomes.customer_id = scores.customer_id
       AND outcomes.date = scores.date + to_months(horizon)
    WHERE churn IN (0, 1) AND NOT is_deleted
)
SELECT horizon, date, {{confusion_columns}}
FROM cells
GROUP BY horizon, date
