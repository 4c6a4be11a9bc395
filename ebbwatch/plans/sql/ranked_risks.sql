-- Every customer scored in a horizon's test period, ranked by their highest probability.
WITH risks AS (
    SELECT horizon, customer_id, probability AS risk, date AS risk_date
    FROM ({{current_scores}}) JOIN ({{cutoffs}}) USING (horizon)
    WHERE date >= test_start
    QUALIFY row_number() OVER (PARTITION BY horizon, customer_id ORDER BY risk DESC, date) = 1
)
SELECT horizon,
       row_number() OVER (PARTITION BY horizon ORDER BY risk DESC, customer_id) AS risk_rank,
       customer_id, risk, risk_date
FROM risks
