WITH $_cases,
sides AS (
    SELECT model_name, 'Yes' AS row_name, yes, won FROM cases
    UNION ALL SELECT model_name, 'No', NOT yes, NOT won FROM cases
),
classes AS (
    SELECT model_name, row_name, $_measures, tp + fn AS support
    FROM (SELECT model_name, row_name, $_counts FROM sides GROUP BY ALL)
)
FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg(CAST(yes = won AS INTEGER)), count(*) FROM cases GROUP BY 1
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY 1
