WITH $_cases,
counts AS (
    SELECT model_name, count(*) AS size, avg(CAST(yes = won AS INTEGER)) AS accuracy,
        avg(CAST(NOT won AS INTEGER)) AS baseline_accuracy, $_counts
    FROM cases GROUP BY model_name
)
SELECT model_name, size AS cases, accuracy, f1, baseline_accuracy, CAST(0 AS DOUBLE) AS baseline_f1,
    accuracy - baseline_accuracy AS accuracy_gain
FROM (SELECT *, $_measures FROM counts)
