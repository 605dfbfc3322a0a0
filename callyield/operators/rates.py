"""Outcome rates by segment. Every rate table has ``rows``, ``positives`` and ``rate_pct`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.values import percent
from callyield.operators.frames import melt, explode_records


def rates_by(
    df: DataFrame, dimensions: Sequence[str], is_positive: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the positive rate and any extra aggregates for each combination of non-null dimension values."""
    return _with_rate(
        _counts(
            df.dropna(subset=list(dimensions)), dimensions, is_positive, *extra_aggs
        )
    )


def rates_by_dimension(
    df: DataFrame, dimensions: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute the positive rate for every non-null ``value`` of each ``dimension`` in a single scan."""
    unpivoted = melt(
        df.withColumn("_positive", is_positive),
        dimensions,
        "dimension",
        keep=["_positive"],
    )
    return rates_by(unpivoted, ["dimension", "value"], F.col("_positive"))


def rates_by_condition(
    df: DataFrame, conditions: Mapping[str, Column], is_positive: Column
) -> DataFrame:
    """Compute the positive rate for rows matching each named ``condition``, and ``rest_rate_pct`` for all other rows.

    Conditions may overlap, and a condition with no matches still appears in the result.
    """
    match_counts = [
        F.struct(F.count_if(condition), F.count_if(condition & is_positive))
        for condition in conditions.values()
    ]
    totals = _counts(df, [], is_positive, F.array(*match_counts).alias("_hits"))
    by_condition = totals.select(
        F.col("rows").alias("_all_rows"),
        F.col("positives").alias("_all_positives"),
        explode_records(
            {
                "condition": name,
                "rows": F.expr(f"_hits[{index}].col1"),
                "positives": F.expr(f"_hits[{index}].col2"),
            }
            for index, name in enumerate(conditions)
        ),
    )
    rest_rate = percent(
        F.expr("_all_positives - positives"), F.expr("_all_rows - rows")
    )
    return (
        _with_rate(by_condition)
        .withColumn("rest_rate_pct", rest_rate)
        .drop("_all_rows", "_all_positives")
    )


def rate_cube(
    df: DataFrame, dimensions: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute the positive rate over a cube of the dimensions. A null dimension always means "all values".

    Counts are pre-aggregated at the finest grain, so the cube does not multiply the input rows.
    """
    has_null_value = F.array_max(
        F.array(*((F.grouping(name) == 0) & F.isnull(name) for name in dimensions))
    )
    cube = (
        _counts(df, dimensions, is_positive)
        .cube(*dimensions)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("positives").alias("positives"),
            has_null_value.alias("_set_to_null"),
        )
    )
    return _with_rate(cube.where("NOT _set_to_null").drop("_set_to_null"))


def extreme_segments(rates: DataFrame, min_rows: int) -> DataFrame:
    """Return each dimension's best and worst value from ``rates_by_dimension``; ties go to the value that sorts first."""
    extremes = (
        rates.where(F.col("rows") >= min_rows)
        .groupBy("dimension")
        .agg(
            F.count("*").alias("segments"),
            F.min(F.struct(-F.col("rate_pct"), "value", "rate_pct")).alias("best"),
            F.min(F.struct("rate_pct", "value")).alias("worst"),
        )
    )
    columns = [
        f"{extreme}.{name} AS {extreme}_{name}"
        for extreme in ("best", "worst")
        for name in ("value", "rate_pct")
    ]
    return extremes.selectExpr("dimension", "segments", *columns)


def outcome_shares(
    df: DataFrame, dimensions: Sequence[str], target: str, outcomes: Sequence[str]
) -> DataFrame:
    """Compute the share of each listed outcome and of all others per ``dimension`` and ``value``, excluding nulls."""
    unpivoted = melt(df, dimensions, "dimension", keep=[target]).dropna()
    conditions = {outcome: F.col(target) == outcome for outcome in outcomes} | {
        "other": ~F.col(target).isin(*outcomes)
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(f"{name}_share")
        for name, condition in conditions.items()
    ]
    return unpivoted.groupBy("dimension", "value").agg(
        F.count("*").alias("rows"), *shares
    )


def _counts(
    df: DataFrame, dimensions: Sequence[str], is_positive: Column, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.count_if(is_positive).alias("positives"),
        *extra_aggs,
    )


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("rate_pct", percent("positives", "rows"))
