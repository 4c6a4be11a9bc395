-- Labels by the number of calendar months that they really look ahead.
WITH reaches AS (
    SELECT horizon, label, date,
           lead(date, horizon) OVER (PARTITION BY horizon, customer_id ORDER BY date) AS label_date
    FROM ({{panel_labels}})
)
SELECT horizon,
       date_diff('month', date_trunc('month', date), date_trunc('month', label_date))::INT
           AS months_ahead,
       count(*) AS row_count,
       avg(label) AS label_rate
FROM reaches
WHERE label IN (0, 1)
GROUP BY horizon, months_ahead
