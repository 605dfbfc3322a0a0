"""Training log analysis. Logs are keyed by ``run_id`` and ``iter`` and may have duplicates, gaps and missing metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.values import finite_or_null
from callyield.operators.slices import RangeSlices


def apply_early_stopping(logs: DataFrame, patience: int) -> DataFrame:
    """Find each run's best iteration and its stopping point, after ``patience`` iterations without AUC improvement.

    Ties go to the earlier iteration, and iterations logged after the stopping point are ignored.
    """
    steps = logs.select(
        "run_id",
        "iter",
        finite_or_null("eval_auc").alias("auc"),
        finite_or_null("eval_logloss").alias("logloss"),
    )
    rank_key = F.struct("auc", -F.col("iter").cast("bigint"), "iter", "logloss")
    running_best = RangeSlices.of(
        steps.dropna(subset="auc").distinct(), ["iter"], ["run_id"]
    ).with_running_max("best", rank_key)
    iter_state = F.struct("iter", "best")
    first_stop = F.min(
        F.when(F.expr("bigint(iter) - best.iter") >= patience, iter_state)
    )
    stop_points = running_best.rows.groupBy("run_id").agg(
        F.coalesce(first_stop, F.max(iter_state)).alias("stop"),
        first_stop.isNotNull().alias("stopped_early"),
    )
    return stop_points.selectExpr(
        "run_id",
        "stop.best.iter AS best_iter",
        "stop.best.auc AS best_auc",
        "stop.best.logloss AS best_logloss",
        "stop.iter AS stop_iter",
        "stopped_early",
    )


def summarise_runs(logs: DataFrame) -> DataFrame:
    """Return each run's iteration count, first and last training loss, lowest validation loss and time per iteration."""

    def iter_if_finite(metric: str) -> Column:
        return F.when(finite_or_null(metric).isNotNull(), F.col("iter"))

    steps = logs.select(
        "run_id", "iter", "learn_logloss", "eval_logloss", "passed_ms"
    ).distinct()
    min_eval_loss = F.min(
        F.when(
            finite_or_null("eval_logloss").isNotNull(), F.struct("eval_logloss", "iter")
        )
    )
    elapsed_ms = F.max_by("passed_ms", iter_if_finite("passed_ms"))
    return steps.groupBy("run_id").agg(
        F.count("*").alias("iterations"),
        F.max("iter").alias("last_iter"),
        F.min_by("learn_logloss", iter_if_finite("learn_logloss")).alias(
            "first_learn_logloss"
        ),
        F.max_by("learn_logloss", iter_if_finite("learn_logloss")).alias(
            "last_learn_logloss"
        ),
        min_eval_loss["eval_logloss"].alias("min_eval_logloss"),
        min_eval_loss["iter"].alias("min_eval_iter"),
        elapsed_ms.alias("passed_ms"),
        F.try_divide(elapsed_ms, F.max(iter_if_finite("passed_ms")) + 1.0).alias(
            "ms_per_iteration"
        ),
    )
