count(*) AS contacts, count(*) FILTER (won) AS subscribed, 100 * subscribed / nullif(count(*), 0) AS rate_pct
