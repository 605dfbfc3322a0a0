WITH $_cases
SELECT model_name, count(*) FILTER (won) AS positives, count(*) FILTER (NOT won) AS negatives, $_auc
FROM (SELECT *, $_midrank FROM cases WINDOW by_score AS (PARTITION BY model_name ORDER BY probability))
GROUP BY model_name
