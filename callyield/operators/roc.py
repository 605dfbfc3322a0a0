"""Ranking metrics: ROC curves, AUC and cumulative gains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.decisions import round_metric
from callyield.functions.measures import (
    ALL_METRICS,
    CONFUSION_COLUMNS,
    THRESHOLD_METRICS,
    confusion_sums,
    metric_columns,
)
from callyield.functions.values import ceil_div, clip, ratio_or_zero
from callyield.operators.evaluation import class_count_aggregates
from callyield.operators.slices import RangeSlices
from callyield.scratch import materialize

# ``bounded_auc`` uses equal-width bins in log-odds to preserve resolution for scores clustered near 0 or 1.
_BINS_PER_LOG_ODDS = 256
_GRID_EPSILON = 1e-15
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RankedScores:
    """Each group's distinct probabilities in ascending order, with their ``positives`` and ``negatives`` counts.

    Ties are aggregated before the shuffle and rows are sorted in range slices, so results are exact for groups of
    any size.
    """

    slices: RangeSlices
    steps: DataFrame | None = None

    @classmethod
    def of(cls, predictions: DataFrame, group_by: Sequence[str]) -> RankedScores:
        """Rank the predictions once for reuse by the methods below."""
        counts = predictions.groupBy(*group_by, "probability").agg(
            *class_count_aggregates()
        )
        return cls(RangeSlices.of(counts, ["probability"], group_by, ascending=True))

    def traced(self) -> RankedScores:
        """Return an instance with the ROC ``steps`` materialized, so later results need no further sort.

        Only steps that are corners of the curve or contribute to the AUC are kept.
        """
        if self.steps is not None:
            return self
        cumulative = self.slices.with_running_sums(
            pos="positives", neg="negatives"
        ).with_previous("lower_step", _roc_step())
        required_steps = cumulative.where(_is_corner() | _has_positives())
        return replace(
            self, steps=required_steps.stored_with_count("kept", _is_corner())
        )

    def auc(self) -> DataFrame:
        """Return class counts and ``roc_auc``, the probability that a positive outscores a negative (ties count half)."""
        return self._with_area(*_class_sizes())

    def scorecard(self) -> DataFrame:
        """Return the confusion counts and the five headline metrics, rounded for reporting."""
        totals = self._with_area(
            *confusion_sums(F.col("positives"), F.col("negatives"))
        )
        metrics = totals.select(
            *self.slices.group_by,
            *CONFUSION_COLUMNS,
            *metric_columns(*THRESHOLD_METRICS),
            "roc_auc",
        )
        return metrics.withColumns({name: round_metric(name) for name in ALL_METRICS})

    def curve(self) -> DataFrame:
        """Return the ROC points of each group that has both classes, numbered from 0 at the origin.

        A threshold with the same class counts as the next lower one gives a collinear point and is dropped.
        """
        point = F.struct(
            F.expr("kept_total - kept + 1 AS point"),
            F.expr("probability AS threshold"),
            F.expr("(neg_total - neg + negatives) / neg_total AS fpr"),
            F.expr("(pos_total - pos + positives) / pos_total AS tpr"),
        )
        origin = F.expr(
            "struct(0L AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
        )
        points = F.when(_is_highest_score(), F.array(origin, point)).otherwise(
            F.array(point)
        )
        return (
            self.traced()
            .steps.where(_is_corner())
            .select(*self.slices.group_by, F.inline(points))
        )

    def _with_area(self, *extra_aggs: Column) -> DataFrame:
        if self.steps is None:
            cumulative = self.slices.with_running_sums(
                negatives_so_far="negatives"
            ).rows
        else:
            # A probability with no positives adds nothing to the AUC, so it needs no running sum.
            positive_steps = self.steps.where(_has_positives()).withColumnRenamed(
                "neg", "negatives_so_far"
            )
            cumulative = positive_steps.unionByName(
                self.slices.source.where(~_has_positives()), allowMissingColumns=True
            )
        return cumulative.groupBy(*self.slices.group_by).agg(
            *extra_aggs, _auc().alias("roc_auc")
        )


def bounded_auc(
    predictions: DataFrame, group_by: Sequence[str], max_width: float
) -> DataFrame:
    """Approximate the AUC from binned scores, with guaranteed bounds ``auc_low`` and ``auc_high``.

    The error comes only from pairs within a bin that holds unequal scores. Each group has fewer than 18,000 bins.
    Groups whose scores are so clustered that the interval exceeds ``max_width`` fall back to the exact AUC.
    """
    clipped = clip("probability", _GRID_EPSILON, 1 - _GRID_EPSILON)
    bins = predictions.groupBy(
        *group_by,
        F.floor(F.log(clipped / (1 - clipped)) * _BINS_PER_LOG_ODDS).alias("bin"),
    ).agg(
        *class_count_aggregates(),
        (F.min("probability") < F.max("probability")).alias("mixed"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_by).orderBy("bin")
    )
    error_bound = (
        _share_of_pairs(F.when(F.col("mixed"), F.col("negatives") / 2).otherwise(0))
        + _ROUNDING_TOLERANCE
    )
    estimates = materialize(
        bins.withColumn("negatives_so_far", cumulative_negatives)
        .groupBy(*group_by)
        .agg(*_class_sizes(), _auc().alias("roc_auc"), error_bound.alias("doubt"))
    )
    too_wide = F.coalesce(F.col("doubt") * 2 > max_width, F.lit(False))
    if not estimates.where(too_wide).isEmpty():
        fallback_predictions = predictions.join(
            estimates.where(too_wide), list(group_by), "left_semi"
        )
        exact_auc = (
            RankedScores.of(fallback_predictions, group_by)
            .auc()
            .withColumn("doubt", F.lit(_ROUNDING_TOLERANCE))
        )
        estimates = estimates.where(~too_wide).unionByName(exact_auc)
    return estimates.withColumns(
        {
            "auc_low": clip(F.expr("roc_auc - doubt"), 0.0, 1.0),
            "auc_high": clip(F.expr("roc_auc + doubt"), 0.0, 1.0),
        }
    ).drop("doubt")


def capture_by_budget(
    predictions: DataFrame,
    key: str,
    group_by: Sequence[str],
    budgets_pct: Sequence[int],
) -> DataFrame:
    """Count the positives (``caught``) among each group's top-scored rows for each budget.

    A budget is a percentage of the group's rows, rounded up to a whole row.
    """
    ordered = RangeSlices.of(
        predictions.select(*group_by, key, "probability", "label"),
        [F.desc("probability"), key],
        group_by,
    )
    matching_budgets = F.filter(
        F.lit(list(budgets_pct)),
        lambda budget: ceil_div(F.col("calls_total") * budget, 100) == F.col("calls"),
    )
    # Cheap pre-filter: only a row that reaches the next whole percent can be a budget cutoff.
    is_percent_boundary = F.expr(
        "100 * calls DIV calls_total > 100 * (calls - 1) DIV calls_total"
    )
    return (
        ordered.with_running_sums(calls=F.lit(1), caught="label")
        .rows.where(is_percent_boundary)
        .select(
            *group_by,
            F.explode(matching_budgets).alias("budget_pct"),
            "calls",
            "caught",
            F.col("probability").alias("cutoff"),
            F.expr("caught / calls AS precision"),
            ratio_or_zero("caught", "caught_total").alias("recall"),
        )
    )


def _roc_step() -> Column:
    return F.struct("positives", "negatives")


def _has_positives() -> Column:
    return F.expr("coalesce(positives, 0) > 0")


def _is_highest_score() -> Column:
    return F.expr("pos = pos_total AND neg = neg_total")


def _is_corner() -> Column:
    return F.expr("pos_total > 0 AND neg_total > 0") & (
        _is_highest_score() | ~_roc_step().eqNullSafe(F.col("lower_step"))
    )


def _class_sizes() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _auc() -> Column:
    return _share_of_pairs(F.expr("negatives_so_far - negatives / 2"))


def _share_of_pairs(negatives_per_positive: Column) -> Column:
    """Return the fraction of all positive-negative pairs covered, given each row's ``negatives_per_positive``."""
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("positives") * negatives_per_positive), total_pairs)
