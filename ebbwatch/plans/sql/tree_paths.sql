-- Every node that each row of the enclosing statement's "subjects" visits in its horizon's trees,
-- with what the step added and the feature that led there.
WITH RECURSIVE inputs AS (
    SELECT subject, feature, value
    FROM (
        SELECT subject, COLUMNS('^(transaction_|plan_|quarter$|month$)')::DOUBLE FROM subjects
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (subject))))
),
walk AS (
    SELECT subject, horizon, tree_no, node_no, NULL::VARCHAR AS credited, weight AS added
    FROM subjects JOIN tree_nodes USING (horizon)
    WHERE node_no = 0
    UNION ALL
    SELECT walk.subject, child.horizon, child.tree_no, child.node_no,
           node.feature, child.weight - node.weight
    FROM walk
    JOIN tree_nodes node USING (horizon, tree_no, node_no)
    LEFT JOIN inputs ON inputs.subject = walk.subject AND inputs.feature = node.feature
    JOIN tree_nodes child
        ON child.horizon = node.horizon AND child.tree_no = node.tree_no
       AND child.node_no = 2 * node.node_no::BIGINT + if(
               coalesce(value < nullif(node.threshold, 'NaN'::DOUBLE), node.missing_left), 1, 2
           )
    WHERE node.feature IS NOT NULL
)
SELECT * FROM walk
