WITH $_cases,
ordered AS (
    SELECT model_name, won, probability, row_number() OVER (model ORDER BY probability DESC, contact_id) AS place,
        count(*) OVER model AS size, count(*) FILTER (won) OVER model AS positives
    FROM cases WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, CAST(budget AS INTEGER) AS budget_pct, count(*) AS calls, count(*) FILTER (won) AS caught,
    min(probability) AS cutoff, caught / count(*) AS "precision", coalesce(caught / nullif(positives, 0), 0) AS recall
FROM (SELECT *, unnest(range(10, 101, 10)) AS budget FROM ordered)
WHERE 100 * (place - 1) < size * budget
GROUP BY model_name, budget, positives
