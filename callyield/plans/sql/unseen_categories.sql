WITH profiles AS (SELECT prospect_id AS row_id, * FROM prospects), $_inputs, $_codes
SELECT feature, value, count(*) AS prospects, 100 * count(*) / (SELECT count(*) FROM profiles) AS share_pct,
    min(row_id) AS first_prospect_id
FROM texts ANTI JOIN codes USING (feature, value)
GROUP BY feature, value
