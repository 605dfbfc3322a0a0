-- The categories of labelled contacts with their numbers and sizes.
codes AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
    FROM (
        SELECT feature, coalesce(value, 'nan') AS value, count(*) AS size
        FROM contacts UNPIVOT INCLUDE NULLS (value FOR feature IN ($_text_features))
        WHERE y IN ('yes', 'no') GROUP BY 1, 2
    )
)
