-- Ten consecutive folds within each class of the two-month training rows.
SELECT customer_id, date, label,
       (ntile(10) OVER (PARTITION BY label ORDER BY customer_id, date) - 1)::INT AS fold
FROM ({{temporal_split}})
WHERE horizon = 2 AND split_name = 'train' AND is_usable
