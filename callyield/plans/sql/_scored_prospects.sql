profiles AS (SELECT prospect_id AS row_id, * FROM prospects),
$_tree_scores
