WITH profiles AS (SELECT prospect_id AS row_id, * FROM prospects), $_both_scores
SELECT prospect_id, round(logistic, 4) AS logistic_probability, round(p, 4) AS tree_probability,
    if(logistic >= 0.5, 'YES', 'NO') AS logistic_prediction, if(p >= 0.5, 'YES', 'NO') AS tree_prediction,
    logistic_prediction = tree_prediction AS agree, p BETWEEN 0.3 AND 0.6 AS ambiguous
FROM both_scores
