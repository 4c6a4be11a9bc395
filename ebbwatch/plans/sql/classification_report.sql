-- Precision, recall and F1 per class, and their plain and weighted means.
WITH classes AS (
    SELECT horizon, class::VARCHAR AS class_name,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({{labelled_scores}}))
    GROUP BY horizon, class
)
SELECT * FROM classes
UNION ALL
SELECT horizon, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY horizon
UNION ALL
SELECT horizon, 'weighted', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY horizon
