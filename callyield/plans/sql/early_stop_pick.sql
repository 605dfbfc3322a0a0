WITH steps AS (
    SELECT *, eval_auc > coalesce(max(eval_auc) OVER earlier, '-infinity') AS is_record
    FROM (SELECT DISTINCT * FROM training_logs WHERE isfinite(eval_auc))
    WINDOW earlier AS (PARTITION BY run_id ORDER BY iter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
waits AS (
    SELECT *, CAST(iter AS BIGINT) - max(if(is_record, iter, NULL)) OVER (PARTITION BY run_id ORDER BY iter) AS waited
    FROM steps
),
stops AS (
    SELECT run_id, coalesce(min(iter) FILTER (waited >= 30), max(iter)) AS stop_iter, max(waited) >= 30 AS stopped_early
    FROM waits GROUP BY run_id
)
SELECT run_id, iter AS best_iter, eval_auc AS best_auc, if(isfinite(eval_logloss), eval_logloss, NULL) AS best_logloss,
    stop_iter, stopped_early
FROM steps JOIN stops USING (run_id)
WHERE is_record AND iter <= stop_iter
QUALIFY iter = max(iter) OVER (PARTITION BY run_id)
