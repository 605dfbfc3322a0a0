WITH $_calls
SELECT age_group, job, housing, $_rate
FROM calls
GROUP BY CUBE (age_group, job, housing)
HAVING count(*) > 0 AND (age_group IS NOT NULL OR grouping(age_group) = 1) AND (job IS NOT NULL OR grouping(job) = 1)
    AND (housing IS NOT NULL OR grouping(housing) = 1)
