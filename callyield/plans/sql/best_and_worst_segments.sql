WITH $_segments
SELECT dimension, count(*) AS segments,
    first(value ORDER BY rate_pct DESC, value) AS best_value, max(rate_pct) AS best_rate_pct,
    first(value ORDER BY rate_pct, value) AS worst_value, min(rate_pct) AS worst_rate_pct
FROM segments WHERE contacts >= 30 GROUP BY dimension
