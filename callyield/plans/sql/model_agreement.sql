WITH scores AS (SELECT DISTINCT *, probability >= 0.5 AS yes FROM model_scores WHERE probability BETWEEN 0 AND 1)
SELECT a.model_name AS model_a, b.model_name AS model_b,
    CASE WHEN a.probability < 0.3 THEN 'low' WHEN a.probability > 0.6 THEN 'high' ELSE 'middle' END AS band,
    count(*) AS contacts, count(*) FILTER (a.yes AND b.yes) AS both_yes,
    count(*) FILTER (NOT a.yes AND NOT b.yes) AS both_no, count(*) FILTER (a.yes > b.yes) AS only_a_yes,
    count(*) FILTER (a.yes < b.yes) AS only_b_yes, avg(CAST(a.yes = b.yes AS INTEGER)) AS agreement
FROM scores a JOIN scores b ON a.contact_id = b.contact_id AND a.model_name < b.model_name
GROUP BY 1, 2, 3
