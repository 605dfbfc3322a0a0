WITH $_cases,
shared AS (
    FROM cases QUALIFY count(*) OVER (PARTITION BY contact_id) = (SELECT count(DISTINCT model_name) FROM cases)
),
counts AS (
    SELECT model_name, count(*) AS size, avg(CAST(yes = won AS INTEGER)) AS accuracy, $_counts, $_auc
    FROM (SELECT *, $_midrank FROM shared WINDOW by_score AS (PARTITION BY model_name ORDER BY probability))
    GROUP BY model_name
)
SELECT model_name, metric, size AS cases, round(exact, 4) AS value,
    coalesce(value = max(value) OVER (PARTITION BY metric), false) AS is_best
FROM (SELECT *, $_measures FROM counts)
UNPIVOT INCLUDE NULLS (exact FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
