WITH $_signs
SELECT sign, severity, count(*) FILTER (applies) AS prospects,
    100 * count(*) FILTER (applies) / nullif(count(prospect_id), 0) AS share_pct
FROM rules LEFT JOIN signs USING (rule) GROUP BY sign, severity
