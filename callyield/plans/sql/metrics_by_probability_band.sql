WITH $_cases,
banded AS (
    SELECT *, CASE WHEN probability < 0.3 THEN '0-30' WHEN probability < 0.5 THEN '30-50'
        WHEN probability < 0.7 THEN '50-70' ELSE '70-100' END AS band
    FROM cases
)
SELECT model_name, band, count(won) AS cases, count(*) FILTER (won) AS positives, avg(probability) AS mean_probability,
    avg(CAST(won AS INTEGER)) AS actual_rate, avg(CAST(yes = won AS INTEGER)) AS accuracy
FROM (SELECT DISTINCT model_name, unnest(['0-30', '30-50', '50-70', '70-100']) AS band FROM cases)
LEFT JOIN banded USING (model_name, band)
GROUP BY model_name, band
