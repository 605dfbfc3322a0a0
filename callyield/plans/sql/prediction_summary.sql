WITH $_scored_prospects
SELECT prediction, count(p) AS prospects, avg(p) AS mean_probability, avg(2 * abs(p - 0.5)) AS mean_confidence
FROM (VALUES ('YES'), ('NO')) AS decisions (prediction) LEFT JOIN scored ON prediction = if(p >= 0.5, 'YES', 'NO')
GROUP BY prediction
