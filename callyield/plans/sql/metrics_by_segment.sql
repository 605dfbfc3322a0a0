WITH $_cases
SELECT *, $_measures
FROM (
    SELECT model_name, dimension, value, $_counts
    FROM cases UNPIVOT (value FOR dimension IN (job, contact, age_group)) GROUP BY ALL
)
