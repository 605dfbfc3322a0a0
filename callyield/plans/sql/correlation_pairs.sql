WITH $_calls, $_columns,
variables AS (
    SELECT if(feature = 'y', 'y_bin', feature) AS name, position
    FROM columns WHERE data_type <> 'string' OR feature = 'y'
),
cells AS (
    SELECT contact_id, name, value
    FROM (SELECT *, CAST(won AS INTEGER) AS y_bin FROM calls) UNPIVOT (value FOR name IN (y_bin, $_number_features))
),
measured AS (
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS size,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (contact_id) GROUP BY 1, 2
)
SELECT variable_a, variable_b, coalesce(size, 0) AS n, correlation
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM variables a JOIN variables b ON a.position > b.position)
LEFT JOIN measured USING (variable_a, variable_b)
