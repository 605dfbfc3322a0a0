"""Confusion matrix counts (``tp``, ``fp``, ``fn``, ``tn``) and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.decisions import THRESHOLD, is_predicted_positive
from callyield.functions.values import ratio_or_zero

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# SQL expressions for each metric's numerator and denominator.
_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
THRESHOLD_METRICS = tuple(_METRIC_FRACTIONS)
POSITIVE_CLASS_METRICS = ("precision", "recall", "f1")
ALL_METRICS = (*THRESHOLD_METRICS, "roc_auc")


def confusion_sums(
    positives: Column, negatives: Column, threshold: float = THRESHOLD
) -> list[Column]:
    """Aggregate positive and negative counts per ``probability`` into the four confusion matrix counts."""
    pred = is_predicted_positive("probability", threshold)
    cells = {
        "tp": (pred, positives),
        "fp": (pred, negatives),
        "fn": (~pred, positives),
        "tn": (~pred, negatives),
    }
    return [
        F.coalesce(F.sum(F.when(condition, count)), F.lit(0)).alias(name)
        for name, (condition, count) in cells.items()
    ]


def case_count() -> Column:
    """Return the total number of cases in the confusion matrix."""
    return F.expr(" + ".join(CONFUSION_COLUMNS))


def metric_columns(*names: str) -> list[Column]:
    """Return one column per metric, aliased to its name. A zero denominator yields 0."""
    return [
        ratio_or_zero(*map(F.expr, _METRIC_FRACTIONS[name])).alias(name)
        for name in names
    ]
