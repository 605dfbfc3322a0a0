WITH profiles AS (SELECT contact_id AS row_id, * FROM contacts), $_tree_scores, $_columns,
sizes AS (
    SELECT tree_id, leaf, coalesce(worth, 0) AS worth, count(*) AS size
    FROM reached LEFT JOIN leaves USING (tree_id, leaf) GROUP BY 1, 2, 3
),
gains AS (
    SELECT split.feature AS feature, sum(a.size * b.size * (a.worth - b.worth) ** 2 / (a.size + b.size)) AS gain
    FROM splits JOIN sizes a USING (tree_id) JOIN sizes b ON b.tree_id = a.tree_id AND b.leaf = xor(a.leaf, step)
    WHERE a.leaf < b.leaf GROUP BY 1
),
shares AS (
    SELECT feature, position AS place, coalesce(100 * gain / nullif(sum(gain) OVER (), 0), 0) AS importance
    FROM columns LEFT JOIN gains USING (feature) WHERE feature <> 'y'
)
SELECT CAST(row_number() OVER (ORDER BY importance DESC, place) AS INTEGER) AS position, feature, importance
FROM shares ORDER BY 1 LIMIT 15
