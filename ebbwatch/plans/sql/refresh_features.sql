-- The feature table of the updated panel, with the plan codes from before the updates.
WITH history AS ({{merge_month_updates}})
SELECT * EXCLUDE (churn_1m) FROM ({{history_features}})
