WITH $_cases,
steps AS (
    SELECT model_name, probability AS threshold, count(*) FILTER (won) AS pos, count(*) FILTER (NOT won) AS neg
    FROM cases GROUP BY ALL
),
kept AS (
    SELECT model_name, threshold, sum(neg) OVER falling / sum(neg) OVER model AS fpr,
        sum(pos) OVER falling / sum(pos) OVER model AS tpr
    FROM steps
    WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY sum(pos) OVER model > 0 AND sum(neg) OVER model > 0
        AND (row_number() OVER falling = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER falling)
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point, threshold, fpr, tpr
FROM kept
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM kept
