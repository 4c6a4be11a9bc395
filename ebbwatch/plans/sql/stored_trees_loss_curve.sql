-- Each imported model's validation quality after every tree.
WITH subjects AS MATERIALIZED (
    SELECT row_number() OVER () AS subject, *
    FROM ({{preprocess_panel}}) JOIN ({{temporal_split}}) USING (customer_id, date)
    WHERE split_name = 'validation' AND is_usable
),
trees AS (SELECT DISTINCT horizon, tree_no FROM tree_nodes WHERE horizon IN (1, 2)),
per_tree AS (SELECT subject, tree_no, sum(added) AS added FROM ({{tree_paths}}) GROUP BY ALL),
running AS (
    SELECT horizon, tree_no, label,
           sum(coalesce(added, 0)) OVER (PARTITION BY subject ORDER BY tree_no) AS margin
    FROM subjects JOIN trees USING (horizon) LEFT JOIN per_tree USING (subject, tree_no)
)
SELECT horizon, tree_no, count(margin) AS validation_rows,
       avg(ln(1 + exp(if(label = 1, -margin, margin)))) AS log_loss,
       coalesce(avg(label) FILTER (margin > 0), 0) AS precision,
       coalesce(avg((margin > 0)::INT) FILTER (label = 1), 0) AS recall
FROM trees LEFT JOIN running USING (horizon, tree_no)
GROUP BY horizon, tree_no
