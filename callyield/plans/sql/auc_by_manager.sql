WITH $_cases
SELECT model_name, manager_id, count(*) FILTER (won) AS positives, count(*) FILTER (NOT won) AS negatives, $_auc
FROM (SELECT *, $_midrank FROM cases WINDOW by_score AS (PARTITION BY model_name, manager_id ORDER BY probability))
WHERE manager_id IS NOT NULL
GROUP BY model_name, manager_id
