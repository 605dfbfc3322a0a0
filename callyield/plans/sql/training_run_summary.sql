SELECT run_id, count(DISTINCT iter) AS iterations, max(iter) AS last_iter,
    first(learn_logloss ORDER BY iter) FILTER (isfinite(learn_logloss)) AS first_learn_logloss,
    last(learn_logloss ORDER BY iter) FILTER (isfinite(learn_logloss)) AS last_learn_logloss,
    min(eval_logloss) FILTER (isfinite(eval_logloss)) AS min_eval_logloss,
    first(iter ORDER BY eval_logloss, iter) FILTER (isfinite(eval_logloss)) AS min_eval_iter,
    arg_max(passed_ms, iter) AS passed_ms,
    arg_max(passed_ms, iter) / nullif(max(CAST(iter AS BIGINT)) FILTER (passed_ms IS NOT NULL) + 1, 0)
        AS ms_per_iteration
FROM training_logs GROUP BY run_id
