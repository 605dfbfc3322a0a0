WITH $_calls
SELECT manager_id, contacts, subscribed, customers, rate_pct, rank() OVER (ORDER BY rate_pct DESC) AS rate_rank
FROM (SELECT manager_id, count(DISTINCT customer_id) AS customers, $_rate FROM calls GROUP BY manager_id)
WHERE manager_id IS NOT NULL
