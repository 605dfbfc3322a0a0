WITH profiles AS (SELECT contact_id AS row_id, y = 'yes' AS won, * FROM contacts WHERE y IN ('yes', 'no')),
$_tree_scores,
stages AS (
    SELECT tree_id, won, sum(coalesce(worth, 0)) OVER (PARTITION BY row_id ORDER BY tree_id) AS margin,
        1 / (1 + exp(-margin)) AS p, p >= 0.5 AS yes
    FROM profiles JOIN reached USING (row_id) LEFT JOIN leaves USING (tree_id, leaf)
),
counts AS (
    SELECT tree_id, avg(-ln(if(won, p, 1 - p))) AS logloss, $_counts
    FROM model_trees LEFT JOIN stages USING (tree_id) GROUP BY tree_id
)
SELECT CAST(row_number() OVER (ORDER BY tree_id) AS INTEGER) AS trees, tree_id, logloss, f1
FROM (SELECT *, $_measures FROM counts)
