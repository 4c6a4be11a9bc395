-- Twelve steps of the Markov chain of observed monthly moves.
WITH RECURSIVE kept AS (
    SELECT customer_id, date,
           if(churn = 1, 'churned', 'plan:' || coalesce(plan_type, 'Unknown')) AS state
    FROM ({{panel}})
    WHERE day(date) = 1 AND churn IN (0, 1)
),
moves AS (
    SELECT this.state, next.state AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY this.state) AS chance
    FROM kept this
    JOIN kept next
        ON next.customer_id = this.customer_id AND next.date = this.date + INTERVAL 1 MONTH
    GROUP BY this.state, next.state
),
chances AS (
    SELECT * FROM moves
    UNION ALL
    SELECT DISTINCT state, state, if(state IN (SELECT state FROM moves), 0, 1) FROM kept
),
forecast AS (
    SELECT 0 AS step, state,
           count(*) FILTER (date = (SELECT max(date) FROM kept))::DOUBLE AS expected_customers
    FROM kept
    GROUP BY state
    UNION ALL
    SELECT step + 1, next_state, sum(expected_customers * chance)
    FROM forecast JOIN chances USING (state)
    WHERE step < 12
    GROUP BY step, next_state
)
SELECT * FROM forecast
