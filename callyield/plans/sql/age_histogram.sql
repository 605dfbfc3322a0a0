WITH measured AS (SELECT y, CAST(age AS DOUBLE) AS x, 30 AS bins FROM contacts),
$_histogram
