WITH profiles AS (
    SELECT [prospect_id, duration] AS row_id, *
    FROM (SELECT * REPLACE (unnest(range(0, 1501, 100)) AS duration) FROM prospects WHERE contact IS NOT NULL)
),
$_tree_scores
SELECT contact, CAST(duration AS INTEGER) AS duration, count(*) AS prospects, avg(p) AS mean_probability,
    count(*) FILTER (p >= 0.5) AS predicted_yes
FROM scored GROUP BY 1, 2
