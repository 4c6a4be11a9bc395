-- The riskiest active customers of each horizon, as many as left after its validation month.
WITH shares AS (
    SELECT horizon, avg(label) AS share
    FROM ({{panel_labels}}) JOIN ({{cutoffs}}) USING (horizon)
    WHERE date >= validation_start AND date < test_start AND label IN (0, 1) AND churn = 0
    GROUP BY horizon
),
active AS (
    SELECT customer_id FROM ({{panel}})
    QUALIFY date = max(date) OVER (PARTITION BY customer_id) AND churn = 0
)
SELECT horizon,
       row_number() OVER (PARTITION BY horizon ORDER BY risk DESC, customer_id) AS risk_rank,
       customer_id, risk, risk_date
FROM (SELECT * EXCLUDE (risk_rank) FROM ({{ranked_risks}}))
JOIN active USING (customer_id) JOIN shares USING (horizon)
QUALIFY risk_rank <= ceil(share * count(*) OVER (PARTITION BY horizon))
