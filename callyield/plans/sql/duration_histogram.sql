WITH measured AS (
    SELECT y, CAST(least(greatest(duration, 0), 1500) AS DOUBLE) AS x, 40 AS bins
    FROM contacts WHERE duration IS NOT NULL
),
$_histogram
