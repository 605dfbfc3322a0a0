WITH $_calls, $_columns,
cells AS (
    SELECT feature, value FROM calls UNPIVOT INCLUDE NULLS (value FOR feature IN (y, $_text_features))
    UNION ALL
    SELECT feature, CAST(if(value = 0, 0, value) AS VARCHAR)
    FROM calls UNPIVOT INCLUDE NULLS (value FOR feature IN ($_number_features))
)
SELECT feature AS column_name, position, data_type, count(cells.feature) AS total_rows,
    total_rows - count(value) AS missing, count(*) FILTER (value = 'unknown') AS unknown_count,
    count(DISTINCT value) AS distinct_values
FROM columns LEFT JOIN cells USING (feature)
GROUP BY 1, 2, 3
