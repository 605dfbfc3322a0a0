WITH $_columns,
ranges (feature, low, high) AS (
    VALUES ('age', 18, 95), ('duration', 0, 1500), ('campaign', 1, 30), ('pdays', 0, 999), ('previous', 0, 7),
        ('emp_var_rate', -3.4, 1.4), ('cons_price_idx', 92, 95), ('cons_conf_idx', -50, -26), ('euribor3m', 0.6, 5),
        ('nr_employed', 4963.6, 5228.1)
),
seen AS (SELECT DISTINCT feature, value, true AS known FROM contacts UNPIVOT (value FOR feature IN ($_text_features))),
judged AS (
    SELECT prospect_id, feature, value BETWEEN low AND high AS allowed
    FROM (FROM prospects UNPIVOT (value FOR feature IN ($_number_features))) JOIN ranges USING (feature)
    WHERE isfinite(value)
    UNION ALL
    SELECT prospect_id, feature, CASE feature
        WHEN 'month' THEN value IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
        WHEN 'day_of_week' THEN value IN ('mon', 'tue', 'wed', 'thu', 'fri')
        ELSE known IS NOT NULL END
    FROM (FROM prospects UNPIVOT (value FOR feature IN ($_text_features))) LEFT JOIN seen USING (feature, value)
)
SELECT feature, (SELECT count(*) FROM prospects) AS checked,
    (SELECT count(*) FROM prospects) - count(allowed) AS missing,
    count(*) FILTER (NOT allowed) AS violations, min(prospect_id) FILTER (NOT allowed) AS first_prospect_id
FROM columns LEFT JOIN judged USING (feature)
WHERE feature <> 'y'
GROUP BY feature
