WITH $_calls,
timed AS (SELECT *, (SELECT median(CAST(duration AS DOUBLE)) FROM calls WHERE won) AS threshold FROM calls)
SELECT job, threshold,
    count(*) FILTER (duration > threshold) AS long_calls,
    100 * avg(CAST(won AS INTEGER)) FILTER (duration > threshold) AS long_rate_pct,
    count(*) FILTER (duration <= threshold) AS short_calls,
    100 * avg(CAST(won AS INTEGER)) FILTER (duration <= threshold) AS short_rate_pct
FROM timed WHERE job IS NOT NULL AND duration IS NOT NULL AND threshold IS NOT NULL
GROUP BY job, threshold
