SELECT CAST(y = 'yes' AS INTEGER) AS label, count(*) AS contacts,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS logistic_weight,
    max(count(*)) OVER () / count(*) AS tree_weight
FROM contacts WHERE y IN ('yes', 'no') GROUP BY y
