WITH $_calls
SELECT dimension, value, count(*) AS contacts, count(*) FILTER (y = 'no') / count(*) AS no_share,
    count(*) FILTER (won) / count(*) AS yes_share, count(*) FILTER (y NOT IN ('yes', 'no')) / count(*) AS other_share
FROM calls UNPIVOT (value FOR dimension IN (job, housing, age_group))
WHERE y IS NOT NULL
GROUP BY dimension, value
