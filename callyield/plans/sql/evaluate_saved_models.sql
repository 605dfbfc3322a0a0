WITH profiles AS (SELECT contact_id AS row_id, y = 'yes' AS won, * FROM contacts WHERE y IN ('yes', 'no')),
$_both_scores,
ranked AS (
    SELECT model_name, won, probability >= 0.5 AS yes, $_midrank
    FROM both_scores UNPIVOT (probability FOR model_name IN (logistic, p AS trees))
    WINDOW by_score AS (PARTITION BY model_name ORDER BY probability)
),
counts AS (
    SELECT model_name, $_counts, $_auc
    FROM (VALUES ('logistic'), ('trees')) AS models (model_name) LEFT JOIN ranked USING (model_name) GROUP BY 1
)
SELECT model_name, tp, fp, fn, tn, round(accuracy, 4) AS accuracy, round("precision", 4) AS "precision",
    round(recall, 4) AS recall, round(f1, 4) AS f1, round(roc_auc, 4) AS roc_auc
FROM (SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy, $_measures FROM counts)
