-- The rows of "profiles" as one row per row_id and feature.
texts AS (
    SELECT row_id, feature, coalesce(value, 'nan') AS value
    FROM profiles UNPIVOT INCLUDE NULLS (value FOR feature IN ($_text_features))
),
numbers AS (
    SELECT row_id, feature, value FROM profiles UNPIVOT (value FOR feature IN ($_number_features)) WHERE isfinite(value)
)
