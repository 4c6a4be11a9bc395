-- Churn of contacted and held-out customers in the month after their first contact, by risk.
WITH listed AS (
    SELECT customer_id, date_trunc('month', contact_date) AS month, is_held_out
    FROM retention_contacts
    WHERE customer_id IS NOT NULL AND contact_date IS NOT NULL AND is_held_out IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY contact_date, contact_id) = 1
),
risks AS (
    SELECT listed.*, probability AS risk
    FROM listed JOIN ({{current_scores}}) USING (customer_id)
    WHERE horizon = 2 AND date < month
    QUALIFY date = max(date) OVER (PARTITION BY customer_id)
),
outcomes AS (
    SELECT customer_id, date_trunc('month', date) - INTERVAL 1 MONTH AS month,
           if(churn IN (0, 1), churn, NULL) AS outcome
    FROM ({{panel}})
    QUALIFY date = max(date) OVER (PARTITION BY customer_id, date_trunc('month', date))
),
rates AS (
    SELECT decile, count(*) AS customers,
           count(outcome) FILTER (NOT is_held_out) AS contacted,
           count(outcome) FILTER (is_held_out) AS held_out,
           avg(outcome) FILTER (NOT is_held_out) AS contacted_rate,
           avg(outcome) FILTER (is_held_out) AS held_out_rate
    FROM (
        SELECT *, (ntile(10) OVER (ORDER BY risk DESC, customer_id))::INT AS decile
        FROM risks LEFT JOIN outcomes USING (customer_id, month)
    )
    GROUP BY decile
)
SELECT *, held_out_rate - contacted_rate AS effect,
       sqrt(contacted_rate * (1 - contacted_rate) / contacted
            + held_out_rate * (1 - held_out_rate) / held_out) AS standard_error
FROM rates
