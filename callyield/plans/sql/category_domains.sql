WITH $_columns
SELECT feature, coalesce(list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL), []) AS options,
    CAST(count(DISTINCT value) AS INTEGER) AS option_count
FROM columns LEFT JOIN (FROM contacts UNPIVOT (value FOR feature IN ($_text_features))) USING (feature)
WHERE data_type = 'string' AND feature <> 'y'
GROUP BY feature
