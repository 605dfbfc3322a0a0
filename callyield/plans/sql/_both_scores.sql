-- Each row of "profiles" with its tree probability p and its logistic probability.
$_tree_scores,
terms AS (
    SELECT row_id, weight * (coalesce(list_position(categories, value), 0) - 1 - center) / spread AS term
    FROM texts JOIN model_terms USING (feature) WHERE isfinite(spread)
    UNION ALL
    SELECT row_id, weight * (value - center) / spread FROM numbers JOIN model_terms USING (feature)
    UNION ALL
    SELECT row_id, (SELECT sum(weight) FROM model_terms WHERE feature IS NULL AND isfinite(weight)) FROM profiles
),
both_scores AS (
    FROM scored JOIN (
        SELECT row_id, 1 / (1 + exp(-sum(if(isfinite(term), term, 0)))) AS logistic FROM terms GROUP BY row_id
    ) USING (row_id)
)
