"""Column expressions that derive predictions and confidence scores from model probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.values import as_column

THRESHOLD = 0.5
AMBIGUOUS_RANGE = (0.3, 0.6)
DECIMALS = 4


def sigmoid(margin: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-as_column(margin)))


def is_predicted_positive(
    probability: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Return whether the probability is at or above the threshold."""
    return as_column(probability) >= threshold


def prediction_label(probability: Column | str, threshold: float = THRESHOLD) -> Column:
    """Return the prediction as 'YES' or 'NO'."""
    return F.when(is_predicted_positive(probability, threshold), "YES").otherwise("NO")


def confidence(probability: Column | str) -> Column:
    """Return the probability's distance from 0.5, scaled to [0, 1]."""
    return F.abs(as_column(probability) - 0.5) * 2


def certainty_band(probability: Column | str) -> Column:
    """Return 'middle' within the range where models tend to disagree, 'low' below it and 'high' above it."""
    low, high = AMBIGUOUS_RANGE
    probability = as_column(probability)
    return (
        F.when(probability < low, "low")
        .when(probability <= high, "middle")
        .otherwise("high")
    )


def round_metric(value: Column | str) -> Column:
    """Round a probability or metric to the output precision."""
    return F.round(value, DECIMALS)


def score_columns(probability: Column | str = "probability") -> list[Column]:
    """Return rounded ``probability`` and ``confidence`` columns, both computed from the unrounded probability."""
    return [
        round_metric(probability).alias("probability"),
        round_metric(confidence(probability)).alias("confidence"),
    ]
