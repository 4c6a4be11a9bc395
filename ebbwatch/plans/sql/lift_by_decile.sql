-- Gains and calibration per tenth of the scores.
WITH tiled AS (
    SELECT *,
           ntile(10) OVER (PARTITION BY horizon ORDER BY probability DESC, customer_id, date)
               AS tile,
           nullif(avg(label) OVER (PARTITION BY horizon), 0) AS overall_rate,
           nullif(sum(label) OVER (PARTITION BY horizon), 0) AS all_positives
    FROM ({{labelled_scores}})
)
SELECT horizon, tile::INT AS decile, count(*) AS score_count, sum(label)::BIGINT AS positives,
       avg(probability) AS mean_probability,
       avg(label) AS label_rate,
       avg(label) / any_value(overall_rate) AS lift,
       sum(sum(label)) OVER (PARTITION BY horizon ORDER BY tile)
           / any_value(all_positives) AS captured_share
FROM tiled
GROUP BY horizon, tile
