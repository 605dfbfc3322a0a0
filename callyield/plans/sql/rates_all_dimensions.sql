WITH $_segments
SELECT *, rate_pct / (SELECT nullif(100 * avg(CAST(won AS INTEGER)), 0) FROM calls) AS lift FROM segments
