-- The leaves that each row of "profiles" reaches, and its tree probability p.
$_inputs,
splits AS (
    SELECT tree_id, 1 << (generate_subscripts(splits, 1) - 1) AS step, unnest(splits) AS split FROM model_trees
),
steps AS (
    SELECT row_id, tree_id, step FROM texts JOIN splits ON feature = split.feature
    WHERE list_contains(split.categories, value)
    UNION ALL
    SELECT row_id, tree_id, step FROM numbers JOIN splits ON feature = split.feature
    WHERE isfinite(split.border) AND value > split.border
    UNION ALL
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM profiles
),
reached AS (SELECT row_id, tree_id, bit_or(step) AS leaf FROM steps GROUP BY ALL),
leaves AS (
    FROM (SELECT tree_id, generate_subscripts(leaves, 1) - 1 AS leaf, unnest(leaves) AS worth FROM model_trees)
    WHERE isfinite(worth)
),
scored AS (
    FROM profiles JOIN (
        SELECT row_id, 1 / (1 + exp(-coalesce(sum(worth), 0))) AS p
        FROM profiles LEFT JOIN reached USING (row_id) LEFT JOIN leaves USING (tree_id, leaf)
        GROUP BY row_id
    ) USING (row_id)
)
