WITH $_cases
SELECT *, $_measures
FROM (
    SELECT model_name, CAST(date_trunc('week', contact_ts) AS DATE) AS week_start, $_counts
    FROM cases WHERE contact_ts IS NOT NULL GROUP BY 1, 2
)
