-- Each horizon's confusion counts on its validation month.
SELECT cutoffs.horizon, {{confusion_columns}}
FROM ({{cutoffs}}) cutoffs
LEFT JOIN ({{labelled_scores}}) scores
    ON scores.horizon = cutoffs.horizon AND date >= validation_start AND date < test_start
GROUP BY cutoffs.horizon
