"""Compare the scores of multiple models on the same rows.

Scores are rows of (key, model, ``probability``), at most one per key and model. To avoid a self-join, each key is
aggregated to its *pattern* of model predictions, the patterns are counted, and model pairs are built from the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.decisions import certainty_band, is_predicted_positive
from callyield.functions.measures import ALL_METRICS, case_count
from callyield.functions.values import ratio_or_zero
from callyield.operators.frames import melt


def filter_scored_by_all(
    cases_df: DataFrame, key_col: str, model_col: str
) -> DataFrame:
    """Keep only the cases whose key was scored by every model."""
    num_models = cases_df.agg(F.count_distinct(model_col)).first()[0]
    counted_df = cases_df.withColumn(
        "_models", F.count("*").over(Window.partitionBy(key_col))
    )
    return counted_df.where(F.col("_models") == num_models).drop("_models")


def build_leaderboard(scorecard_df: DataFrame, model_col: str) -> DataFrame:
    """Unpivot a scorecard (one row per model) to (model, metric, cases, value) and flag the best models per metric."""
    metrics_df = melt(
        scorecard_df.withColumn("cases", case_count()),
        ALL_METRICS,
        "metric",
        keep=[model_col, "cases"],
    )
    is_best = F.col("value") == F.max("value").over(Window.partitionBy("metric"))
    return metrics_df.select(
        model_col,
        "metric",
        "cases",
        "value",
        F.coalesce(is_best, F.lit(False)).alias("is_best"),
    )


def pairwise_agreement(scores_df: DataFrame, key_col: str, model_col: str) -> DataFrame:
    """Compute the agreement rate for each pair of models, grouped by the first model's certainty ``band``."""
    pairs_df = _model_pairs(
        scores_df, key_col, model_col, [certainty_band("probability").alias("band")]
    ).where("a.model < b.model")
    outcomes = {
        "both_yes": "a.yes AND b.yes",
        "both_no": "NOT a.yes AND NOT b.yes",
        "only_a_yes": "a.yes AND NOT b.yes",
        "only_b_yes": "NOT a.yes AND b.yes",
    }
    return (
        pairs_df.groupBy(*_pair_name_columns(), "a.band")
        .agg(
            F.sum("count").alias("rows"),
            *(_count_where(cond).alias(name) for name, cond in outcomes.items()),
        )
        .withColumn("agreement", F.expr("(both_yes + both_no) / rows"))
    )


def pairwise_gains(
    cases_df: DataFrame, key_col: str, model_col: str, per_cases: int
) -> DataFrame:
    """For each ordered model pair, compute model A's extra true and false positives per ``per_cases`` shared cases."""
    pairs_df = _model_pairs(
        cases_df, key_col, model_col, [(F.col("label") == 1).alias("positive")]
    ).where("a.model != b.model")
    true_positives = {side: _count_where(f"{side}.yes AND a.positive") for side in "ab"}
    false_positives = {
        side: _count_where(f"{side}.yes AND NOT a.positive") for side in "ab"
    }
    return pairs_df.groupBy(*_pair_name_columns()).agg(
        F.sum("count").alias("cases"),
        *(
            ratio_or_zero(true_positives[side], _count_where("a.positive")).alias(
                f"recall_{side}"
            )
            for side in "ab"
        ),
        (
            (true_positives["a"] - true_positives["b"])
            * float(per_cases)
            / F.sum("count")
        ).alias("extra_tp"),
        (
            (false_positives["a"] - false_positives["b"])
            * float(per_cases)
            / F.sum("count")
        ).alias("extra_fp"),
    )


def _model_pairs(
    scores_df: DataFrame, key_col: str, model_col: str, extra_fields: Sequence[Column]
) -> DataFrame:
    """Explode each pattern into all prediction pairs (``a``, ``b``), with the ``count`` of keys having that pattern."""
    prediction = F.struct(
        F.col(model_col).alias("model"),
        is_predicted_positive("probability").alias("yes"),
        *extra_fields,
    )
    key_patterns_df = scores_df.groupBy(key_col).agg(
        F.sort_array(F.collect_set(prediction)).alias("pattern")
    )
    pattern_counts_df = key_patterns_df.groupBy("pattern").count()
    return pattern_counts_df.withColumn("a", F.explode("pattern")).withColumn(
        "b", F.explode("pattern")
    )


def _pair_name_columns() -> list[Column]:
    return [F.col(f"{side}.model").alias(f"model_{side}") for side in "ab"]


def _count_where(condition: str) -> Column:
    return F.expr(f"sum(if({condition}, count, 0))")
