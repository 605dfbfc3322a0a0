WITH $_cases
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS cases,
    coalesce(avg(CAST(a.yes AS INTEGER)) FILTER (a.won), 0) AS recall_a,
    coalesce(avg(CAST(b.yes AS INTEGER)) FILTER (a.won), 0) AS recall_b,
    10000 * (count(*) FILTER (a.yes AND a.won) - count(*) FILTER (b.yes AND a.won)) / count(*) AS extra_subscribers,
    10000 * (count(*) FILTER (a.yes AND NOT a.won) - count(*) FILTER (b.yes AND NOT a.won)) / count(*)
        AS extra_wasted_calls
FROM cases a JOIN cases b ON a.contact_id = b.contact_id AND a.model_name <> b.model_name
GROUP BY 1, 2
