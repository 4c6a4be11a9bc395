-- The hundred riskiest customers of each horizon.
SELECT * REPLACE (risk_rank::INT AS risk_rank) FROM ({{ranked_risks}}) WHERE risk_rank <= 100
