-- Area under the ROC curve by the rank-sum formula, average precision and log-loss.
WITH ranked AS (
    SELECT horizon, label, probability,
           (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
           avg(label) OVER (PARTITION BY horizon ORDER BY probability DESC) AS precision_here
    FROM ({{labelled_scores}})
    WINDOW ascending AS (PARTITION BY horizon ORDER BY probability)
)
SELECT horizon, count(*) AS score_count,
       (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision,
       avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-15))) AS log_loss
FROM ranked
GROUP BY horizon
