WITH $_segments,
totals AS (
    SELECT count(*) AS "rows", 21 AS "columns",
        (SELECT sum(missing) FROM ($column_profile)) AS missing,
        (SELECT count(*) FROM ($duplicate_contacts)) AS duplicates,
        100 * count(*) FILTER (won) / nullif(count(y), 0) AS yes_pct,
        count(*) FILTER (y = 'no') / nullif(count(*) FILTER (won), 0) AS imbalance,
        median(CAST(duration AS DOUBLE)) FILTER (won) AS yes, median(CAST(duration AS DOUBLE)) FILTER (y = 'no') AS no,
        yes / nullif(no, 0) AS duration_ratio
    FROM calls
)
SELECT metric, 'all' AS item, value
FROM totals UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (yes, no))))
UNION ALL SELECT 'median_duration', item, value FROM totals UNPIVOT INCLUDE NULLS (value FOR item IN (yes, no))
UNION ALL SELECT dimension || '_rate', value, rate_pct FROM segments WHERE dimension IN ('job', 'housing', 'age_group')
UNION ALL (
    SELECT 'top_job', value, rate_pct FROM segments WHERE dimension = 'job' ORDER BY rate_pct DESC, value LIMIT 1
)
