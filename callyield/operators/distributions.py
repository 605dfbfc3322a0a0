"""Quantiles, summaries, histograms and correlations of numeric columns. Null, NaN and infinity are always ignored.

Spark's exact ``percentile`` collects a group's values in one task. This module counts each distinct value first, then
computes running sums over range partitions, so neither a huge group nor a very frequent value causes skew.
For pre-aggregated rows, pass the name of the count column as ``weight_col``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.values import clip, finite_or_null
from callyield.operators.frames import melt, reindex, create_local_df, fill_missing_bins
from callyield.operators.joins import broadcast_if_small
from callyield.operators.slices import RangeSlices
from callyield.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MAX_CORRELATED_COLUMNS = 63
MAX_BROADCAST_PATTERNS = 20_000


def melt_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (feature, value), keeping only finite values."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    return melt(numeric_df, columns, "feature").where(
        finite_or_null("value").isNotNull()
    )


def cumulative_counts(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's distinct values with their ``count`` and inclusive cumulative count ``up_to``.

    ``up_to_total`` is the group's row count and ``sum_total`` is the sum of its values.
    """
    finite_df = df.where(finite_or_null(value_col).isNotNull())
    counts_df = finite_df.groupBy(
        *group_by, F.col(value_col).cast("double").alias("value")
    ).agg(_row_count(weight_col).alias("count"))
    slices = RangeSlices.of(counts_df, ["value"], group_by)
    return slices.with_running_sums(
        up_to="count", sum=F.col("value") * F.col("count")
    ).rows


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    levels: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the value count ``n`` and each named quantile per group, using linear interpolation."""
    counts_df = cumulative_counts(df, value_col, group_by, weight_col)
    return counts_df.groupBy(*group_by).agg(
        F.sum("count").alias("n"), *_quantile_aggregates(levels)
    )


def describe(
    df: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of ``value`` per group."""
    sum_squares = F.expr("sum(count * pow(value - sum_total / up_to_total, 2))")
    has_variance = F.min("value") < F.max("value")
    return (
        cumulative_counts(df, "value", group_by, weight_col)
        .groupBy(*group_by)
        .agg(
            F.sum("count").alias("n"),
            F.expr("max(sum_total / up_to_total)").alias("mean"),
            F.sqrt(
                F.try_divide(
                    F.when(has_variance, sum_squares).otherwise(0.0), F.sum("count") - 1
                )
            ).alias("std"),
            F.min("value").alias("min_value"),
            *_quantile_aggregates(QUARTILES),
            F.max("value").alias("max_value"),
        )
    )


def summarise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``describe`` statistics per ``feature``, including features with no values."""
    return reindex(
        describe(melt_numeric_columns(df, columns), ["feature"]),
        "feature",
        columns,
        ["n"],
    ).drop("position")


def approx_summary(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute the exact count, min and max per ``feature``, with quartiles accurate to a relative ``rank_error``.

    Uses a single scan; each task shuffles only a small sketch per column.
    """
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), sketch_accuracy(rank_error)
    )
    summary_df = (
        melt_numeric_columns(df, columns)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )
    return reindex(summary_df, "feature", columns, ["n"]).drop("position")


def sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for a rank error, with headroom for merging many tasks' sketches."""
    return int(2 / rank_error)


def histogram(
    df: DataFrame,
    value: Column,
    group_col: str,
    groups: Sequence[str],
    bins: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Count ``rows`` per equal-width ``bin`` between each listed group's min and max. The last bin includes the max.

    A group with one distinct value gets a range of width 1 centred on it. One range per listed group is broadcast.
    """
    values_df = df.where(F.col(group_col).isin(*groups)).withColumn(
        "x", value.cast("double")
    )
    values_df = values_df.where(finite_or_null("x").isNotNull())
    padding = F.when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(group_col).agg(
        (F.min("x") - padding).alias("low"), (F.max("x") + padding).alias("high")
    )
    counts_df = (
        values_df.join(F.broadcast(ranges_df), group_col)
        .groupBy(
            group_col,
            "low",
            "high",
            F.expr(
                f"least(floor({bins} * (x - low) / (high - low)), {bins - 1}) AS bin"
            ),
        )
        .agg(_row_count(weight_col).alias("rows"))
    )
    return fill_missing_bins(
        counts_df, [group_col, "low", "high"], bins, ["rows"]
    ).select(
        group_col,
        "bin",
        F.expr(f"low + bin * (high - low) / {bins} AS bin_start"),
        F.expr(f"low + (bin + 1) * (high - low) / {bins} AS bin_end"),
        "rows",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column with each earlier one, over their ``n`` pairwise-complete rows.

    The result is null if either column is constant on those rows. Each pair's moments are pooled across the null
    patterns in which both columns are present.
    """
    pair_window = Window.partitionBy("a", "b")
    moments_df = (
        _moments_by_null_pattern(df, columns)
        .withColumn("a", F.expr(f"explode(sequence(0, {len(columns) - 1}))"))
        .withColumn("b", F.expr("explode(sequence(0, a))"))
        .where("b < a AND means[a] IS NOT NULL AND means[b] IS NOT NULL")
        .withColumns(
            {
                f"off_{i}": F.expr(f"means[{i}]")
                - F.expr(f"sum(n * means[{i}])").over(pair_window)
                / F.sum("n").over(pair_window)
                for i in "ab"
            }
        )
    )
    ss_ab, ss_aa, ss_bb = (
        F.expr(f"sum(products[{i}][{j}] + n * off_{i} * off_{j})")
        for i, j in ("ab", "aa", "bb")
    )
    both_vary = F.expr("min(lows[a]) < max(highs[a]) AND min(lows[b]) < max(highs[b])")
    coefficient = clip(
        F.when(both_vary, F.try_divide(ss_ab, F.sqrt(ss_aa) * F.sqrt(ss_bb))), -1.0, 1.0
    )
    correlations_df = moments_df.groupBy("a", "b").agg(
        F.sum("n").alias("n"), coefficient.alias("correlation")
    )

    pairs = [
        (a, b, columns[a], columns[b]) for a in range(len(columns)) for b in range(a)
    ]
    pairs_df = create_local_df(
        df.sparkSession, pairs, "a int, b int, variable_a string, variable_b string"
    )
    return (
        pairs_df.join(F.broadcast(correlations_df), ["a", "b"], "left")
        .fillna(0, ["n"])
        .drop("a", "b")
    )


def _moments_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, means, minima, maxima and sums of centred products per null pattern (set of missing columns).

    Centring in a second scan keeps the sums numerically stable regardless of the magnitude of the values.
    """
    if len(columns) > MAX_CORRELATED_COLUMNS:
        raise ValueError(
            f"at most {MAX_CORRELATED_COLUMNS} columns can be correlated at once"
        )
    col_indices = range(len(columns))

    def build_array_sql(template: str, indices: range = col_indices) -> str:
        return f"array({', '.join(template.format(index) for index in indices)})"

    values_df = df.select(
        *(
            finite_or_null(name).cast("double").alias(f"x{i}")
            for i, name in enumerate(columns)
        )
    )
    values_df = values_df.withColumn(
        "gaps",
        F.expr(" + ".join(f"if(x{i} IS NULL, {1 << i}L, 0L)" for i in col_indices)),
    )
    pattern_stats_df = materialize(
        values_df.groupBy("gaps").agg(
            F.count("*").alias("n"),
            F.expr(build_array_sql("avg(x{})")).alias("means"),
            F.expr(build_array_sql("min(x{})")).alias("lows"),
            F.expr(build_array_sql("max(x{})")).alias("highs"),
        )
    )
    pattern_stats_df = broadcast_if_small(pattern_stats_df, MAX_BROADCAST_PATTERNS)
    products_sql = ", ".join(
        build_array_sql(f"sum(d{i} * d{{}})", range(i + 1)) for i in col_indices
    )
    return (
        values_df.join(pattern_stats_df, "gaps")
        .selectExpr(
            "gaps", *(f"coalesce(x{i} - means[{i}], 0D) AS d{i}" for i in col_indices)
        )
        .groupBy("gaps")
        .agg(F.expr(f"array({products_sql})").alias("products"))
        .join(pattern_stats_df, "gaps")
    )


def _row_count(weight_col: str | None) -> Column:
    return F.sum(weight_col) if weight_col else F.count("*")


def _quantile_aggregates(levels: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates over cumulative counts. Quantile q is at zero-based rank q * (n - 1)."""
    quantiles = []
    for name, level in levels.items():
        rank = (F.col("up_to_total") - 1) * level
        lower, upper = (
            F.min(F.when(F.col("up_to") > round_fn(rank), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        quantiles.append(
            (lower + (upper - lower) * F.max(rank - F.floor(rank))).alias(name)
        )
    return quantiles
