"""Binary classification metrics. Each prediction row has a ``probability`` and the true 0/1 ``label``."""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.decisions import THRESHOLD, is_predicted_positive
from callyield.functions.measures import (
    POSITIVE_CLASS_METRICS,
    case_count,
    confusion_sums,
    metric_columns,
)
from callyield.functions.values import ratio_or_zero
from callyield.operators.frames import explode_records, fill_missing_bins


def confusion_counts(
    predictions: DataFrame, group_by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. The result is the ``counts`` input of the functions below."""
    return predictions.groupBy(*group_by).agg(
        *confusion_sums(F.col("label"), 1 - F.col("label"), threshold)
    )


def confusion_cells(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's confusion matrix as four rows of (actual, predicted, cases)."""
    cells = {
        "tn": ("No", "No"),
        "fp": ("No", "Yes"),
        "fn": ("Yes", "No"),
        "tp": ("Yes", "Yes"),
    }
    return counts.select(
        *group_by,
        explode_records(
            {"actual": actual, "predicted": pred, "cases": F.col(name)}
            for name, (actual, pred) in cells.items()
        ),
    )


def class_report(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by accuracy and the macro and weighted averages."""
    pos_metrics = dict(
        zip(
            POSITIVE_CLASS_METRICS, metric_columns(*POSITIVE_CLASS_METRICS), strict=True
        )
    )
    neg_metrics = {
        "precision": ratio_or_zero("tn", F.expr("tn + fn")),
        "recall": ratio_or_zero("tn", F.expr("tn + fp")),
        "f1": ratio_or_zero(F.expr("2 * tn"), F.expr("2 * tn + fp + fn")),
    }
    positives = F.expr("tp + fn")
    negatives = F.expr("tn + fp")
    total = case_count()
    report = {
        "No": (neg_metrics, negatives),
        "Yes": (pos_metrics, positives),
        "accuracy": (
            {"precision": None, "recall": None, "f1": metric_columns("accuracy")[0]},
            total,
        ),
        "macro avg": (
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics},
            total,
        ),
        "weighted avg": (
            {
                name: ratio_or_zero(
                    neg_metrics[name] * negatives + pos_metrics[name] * positives, total
                )
                for name in pos_metrics
            },
            total,
        ),
    }
    return counts.select(
        *group_by,
        explode_records(
            {"row_name": name, **metrics, "support": support}
            for name, (metrics, support) in report.items()
        ),
    )


def compare_to_negative_baseline(
    counts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compare accuracy and F1 with a baseline that always predicts the negative class."""
    return counts.select(
        *group_by,
        case_count().alias("cases"),
        *metric_columns("accuracy", "f1"),
        ratio_or_zero(F.expr("tn + fp"), case_count()).alias("baseline_accuracy"),
        F.lit(0.0).alias("baseline_f1"),
        ratio_or_zero(F.expr("tp - fp"), case_count()).alias("accuracy_gain"),
    )


def confidence_intervals(
    counts: DataFrame, group_by: Sequence[str], confidence_level: float
) -> DataFrame:
    """Return precision, recall and F1 with normal approximations of their bootstrap confidence intervals.

    No resampling is needed: precision and recall are binomial proportions with known variance, and F1 is the
    increasing function 2p / (1 + p) of the binomial proportion p = tp / (tp + fp + fn).
    """
    z = NormalDist().inv_cdf((1 + confidence_level) / 2)
    trials = {"precision": "tp + fp", "recall": "tp + fn", "f1": "tp + fp + fn"}
    estimates = counts.select(
        *group_by,
        "tp",
        explode_records(
            {
                "metric": name,
                "estimate": metric_columns(name)[0],
                "trials": F.expr(trials[name]),
            }
            for name in trials
        ),
    ).withColumn("share", ratio_or_zero("tp", "trials"))
    margin = z * F.sqrt(ratio_or_zero(F.expr("share * (1 - share)"), "trials"))

    def to_metric_bound(proportion: Column) -> Column:
        proportion = F.least(F.greatest(proportion, F.lit(0.0)), F.lit(1.0))
        return F.when(
            F.col("metric") == "f1", 2 * proportion / (1 + proportion)
        ).otherwise(proportion)

    bounds = {
        "ci_low": to_metric_bound(F.col("share") - margin),
        "ci_high": to_metric_bound(F.col("share") + margin),
    }
    return estimates.withColumns(bounds).drop("tp", "trials", "share")


def calibration(
    predictions: DataFrame, group_by: Sequence[str], band_starts: Mapping[str, float]
) -> DataFrame:
    """Compare predicted and actual rates in each named probability ``band``, including empty ones.

    The values of ``band_starts`` must be in ascending order.
    """
    bin_index = (
        sum(
            (F.col("probability") >= start).cast("int")
            for start in band_starts.values()
        )
        - 1
    )
    bands = predictions.groupBy(*group_by, bin_index.alias("bin")).agg(
        F.count("*").alias("cases"),
        F.sum("label").alias("positives"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("actual_rate"),
        F.avg(
            (is_predicted_positive("probability") == (F.col("label") == 1)).cast("int")
        ).alias("accuracy"),
    )
    bands = fill_missing_bins(bands, group_by, len(band_starts), ["cases", "positives"])
    return bands.withColumn(
        "bin", F.lit(list(band_starts))[F.col("bin")]
    ).withColumnRenamed("bin", "band")


def sweep_thresholds(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute metrics at every threshold from 0 to 100%; ``is_best`` flags the lowest one with the highest F1.

    Each prediction is counted once, at the highest threshold it reaches, so the windows span only 101 rows per group.
    """
    nearest_pct = F.rint(F.col("probability") * 100)
    threshold_bin = F.when(
        F.col("probability") >= nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    counts = predictions.groupBy(*group_by, threshold_bin.cast("int").alias("bin")).agg(
        *class_count_aggregates()
    )
    group_window = Window.partitionBy(*group_by)
    cumulative_window = group_window.orderBy(F.desc("bin"))
    threshold_counts = fill_missing_bins(
        counts, group_by, 101, ["positives", "negatives"]
    ).select(
        *group_by,
        F.col("bin").alias("threshold_pct"),
        F.sum("positives").over(cumulative_window).alias("tp"),
        F.sum("negatives").over(cumulative_window).alias("fp"),
        (
            F.sum("positives").over(group_window)
            - F.sum("positives").over(cumulative_window)
        ).alias("fn"),
    )
    current = F.expr(
        "struct(threshold_pct, CAST(tp AS decimal(18)) AS tp, CAST(2 * tp + fp + fn AS decimal(18)) AS base)"
    )

    def is_better_threshold(other: Column) -> Column:
        # Cross-multiply as decimals: doubles lack the precision to compare close ratios of large counts.
        diff = other["tp"] * current["base"] - current["tp"] * other["base"]
        return (diff > 0) | (
            (diff == 0) & (other["threshold_pct"] < current["threshold_pct"])
        )

    return threshold_counts.withColumn(
        "_steps", F.collect_list(current).over(group_window)
    ).select(
        *group_by,
        "threshold_pct",
        "tp",
        "fp",
        *metric_columns(*POSITIVE_CLASS_METRICS),
        (~F.exists("_steps", is_better_threshold)).alias("is_best"),
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives`` from the label."""
    return [
        F.sum("label").alias("positives"),
        (F.count("*") - F.sum("label")).alias("negatives"),
    ]
