-- Confusion counts at each whole-percent cut-off.
WITH judged AS (
    SELECT horizon, label, probability, unnest(range(101))::INT AS threshold_percent
    FROM ({{labelled_scores}})
),
cells AS (
    SELECT *, (probability > threshold_percent::DOUBLE / 100)::INT AS flagged,
           ['tn', 'fn', 'fp', 'tp'][1 + 2 * flagged + label] AS cell
    FROM judged
)
SELECT horizon, threshold_percent, {{confusion_columns}}
FROM cells
GROUP BY horizon, threshold_percent
