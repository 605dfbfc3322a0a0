WITH $_cases,
decisions AS (
    SELECT model_name, won, CAST(step AS INTEGER) AS threshold_pct, probability >= step / 100 AS yes
    FROM (SELECT model_name, won, probability, unnest(range(101)) AS step FROM cases)
)
SELECT model_name, threshold_pct, tp, fp, $_measures,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT model_name, threshold_pct, $_counts FROM decisions GROUP BY ALL)
