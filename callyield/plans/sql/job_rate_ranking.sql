WITH $_calls
SELECT *, CAST(rank() OVER (ORDER BY rate_pct DESC) AS INTEGER) AS rate_rank,
    100 * subscribed / nullif(sum(subscribed) OVER (), 0) AS share_of_yes_pct
FROM (SELECT job, $_rate FROM calls WHERE job IS NOT NULL GROUP BY job)
