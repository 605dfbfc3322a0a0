WITH profiles AS (SELECT prospect_id AS row_id, * FROM prospects), $_inputs, $_codes, $_calls, $_columns,
training AS (
    SELECT feature, code AS x FROM (SELECT *, unnest(range(size)) FROM codes)
    UNION ALL
    SELECT feature, value FROM calls UNPIVOT (value FOR feature IN ($_number_features)) WHERE y IN ('yes', 'no')
),
scales AS (
    SELECT feature, favg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation FROM training GROUP BY feature
),
inputs AS (
    SELECT row_id, feature, coalesce(code, -1) AS x FROM texts LEFT JOIN codes USING (feature, value)
    UNION ALL
    SELECT row_id, feature, if(isfinite(value), value, NULL)
    FROM profiles UNPIVOT INCLUDE NULLS (value FOR feature IN ($_number_features))
)
SELECT row_id AS prospect_id,
    list(coalesce((x - mean) / deviation, 0) ORDER BY data_type <> 'string', position) AS features
FROM inputs JOIN columns USING (feature) LEFT JOIN scales USING (feature)
GROUP BY row_id
