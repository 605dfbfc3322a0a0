"""Row numbering, ranking and top-N selection without shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.operators.slices import RangeSlices

Order = Sequence[Column | str]

ID_BLOCK_BITS = 12


def with_row_number(
    df: DataFrame, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group."""
    return (
        RangeSlices.of(df, order_by, group_by)
        .with_running_sums(position=F.lit(1))
        .rows.drop("position_total")
    )


def with_row_number_by_id(df: DataFrame, key: str) -> DataFrame:
    """Add ``position``, ordered by a unique integer key. Wide rows are shuffled once and never materialized.

    Rows are numbered within blocks of consecutive ids, which are bounded in size because the key is unique.
    """
    blocked = df.withColumn("_block", F.shiftright(key, ID_BLOCK_BITS))
    block_sizes = RangeSlices.of(
        blocked.groupBy("_block").count(), ["_block"]
    ).with_running_sums(_end="count")
    block_offsets = block_sizes.rows.select(
        "_block", (F.col("_end") - F.col("count")).alias("_start")
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(key))
    numbered = blocked.withColumn("_place", row_number).join(block_offsets, "_block")
    return numbered.select(
        *df.columns, (F.col("_start") + F.col("_place")).alias("position")
    )


def with_rank(
    df: DataFrame, value_col: str, key: str, totals: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a higher value) and ``<name>_total`` for each of ``totals``.

    The unique ``key`` does not affect the rank; it only spreads heavily tied values across slices to avoid skew.
    """
    sums = {f"_{name}": name for name in totals}
    ordered = RangeSlices.of(df, [F.desc(value_col), key]).with_running_sums(
        _place=F.lit(1), **sums
    )
    tie_groups = ordered.regrouped([value_col]).with_running_sums(
        _among_equals=F.lit(1)
    )
    return tie_groups.rows.select(
        *df.columns,
        (F.col("_place") - F.col("_among_equals") + 1).alias("rank"),
        *(F.col(f"_{name}_total").alias(f"{name}_total") for name in totals),
    )


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each partition contributes only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Up to the window group limit threshold, Spark applies the limit in each partition before the shuffle, so large
    groups shuffle few rows. Above the threshold, rows are numbered in range slices.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        numbered = with_row_number(df, order_by, group_by)
    return numbered.where(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int")
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. Each partition shuffles only its own first row per group."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
