"""Skew-resistant window calculations.

A window function sends a whole group to one task. Here the rows are instead range-partitioned into *slices* of
roughly equal size, so a large group spans many partitions. The window is evaluated per slice and then corrected with
the group's aggregates from the other slices. Only groups that cross a slice boundary need a correction, which limits
the corrections to two rows per slice and makes them safe to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callyield.scratch import materialize

SLICE_COLUMN = "_slice"

# Modelled on Spark's range partitioning: the sample size per boundary, and the number of narrow rows in about 1 MB.
SAMPLE_PER_SLICE = 300
SMALL_SLICE_ROWS = 50_000


@dataclass(frozen=True)
class RangeSlices:
    """A range-partitioned DataFrame, ordered within each group.

    The sort key should be unique within a group, because rows with equal keys land in the same slice.
    Input expressions are evaluated against ``source``; ``sliced`` holds the same rows plus any derived columns.
    """

    source: DataFrame
    sliced: DataFrame
    order_by: Sequence[Column | str]
    group_by: Sequence[str]
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
        ascending: bool = False,
    ) -> RangeSlices:
        """Range-partition a DataFrame into slices.

        The slices are materialized because their boundaries are sampled and must not change on a retry.
        Set ``ascending`` when ordering by plain ascending columns: each row then looks up its slice, saving a shuffle.
        """
        if ascending:
            sliced_df, num_slices = _assign_slice_ids(
                materialize(df), F.struct(*group_by, *order_by)
            )
        else:
            partitioned_df = df.repartitionByRange(
                *group_by, *order_by
            ).sortWithinPartitions(*group_by, *order_by)
            sliced_df = materialize(
                partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
            )
            num_slices = max(1, sliced_df.rdd.getNumPartitions())
        return cls(
            sliced_df,
            sliced_df.repartitionById(num_slices, SLICE_COLUMN),
            order_by,
            group_by,
            num_slices,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all derived columns and without the slice id."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> RangeSlices:
        """Filter the rows, preserving their order."""
        filtered_df = self.sliced.where(condition)
        return replace(self, source=filtered_df, sliced=filtered_df)

    def regrouped(self, group_by: Sequence[str]) -> RangeSlices:
        """Change the grouping keys without repartitioning. Each new group must be contiguous in the sort order."""
        return replace(self, group_by=group_by)

    def with_running_sums(self, **values: Column | str) -> RangeSlices:
        """For each keyword, add the inclusive running sum as ``name`` and the group total as ``name_total``."""
        preceding_slices = self._across(Window.unboundedPreceding, -1)
        all_slices = self._across()
        corrections, columns = {}, {}
        for name, value in values.items():
            corrections[name] = F.sum(name).over(preceding_slices)
            corrections[f"{name}_total"] = F.sum(name).over(all_slices)
            local_sum = F.sum(value).over(self._within(end=Window.currentRow))
            columns[name] = local_sum + F.coalesce(f"_other.{name}", F.lit(0))
            columns[f"{name}_total"] = F.coalesce(
                f"_other.{name}_total", F.sum(value).over(self._within())
            )
        return self._corrected(
            {name: F.sum(value) for name, value in values.items()}, corrections, columns
        )

    def with_running_max(self, name: str, value: Column) -> RangeSlices:
        """Add the running maximum of ``value``, including the current row."""
        preceding_max = F.max(name).over(self._across(Window.unboundedPreceding, -1))
        local_max = F.max(value).over(self._within(end=Window.currentRow))
        return self._corrected(
            {name: F.max(value)},
            {name: preceding_max},
            {name: F.greatest(local_max, f"_other.{name}")},
        )

    def with_previous(self, name: str, value: Column) -> RangeSlices:
        """Add ``value`` lagged by one row. Requires non-null values and ordering by plain ascending columns."""
        last_value = F.max_by(value, F.struct(*self.order_by))
        lagged = F.coalesce(F.lag(value).over(self._within(-1, -1)), f"_other.{name}")
        return self._corrected(
            {name: last_value},
            {name: F.lag(name).over(self._across(-1, -1))},
            {name: lagged},
        )

    def stored_with_count(self, name: str, condition: Column) -> DataFrame:
        """Materialize the rows with a running count (``name``) and group total (``name_total``) of matching rows.

        Corrections are computed from the materialized rows, so downstream uses share one shuffle and window pass.
        """
        total_col = f"{name}_total"
        matches = F.count_if(condition)
        counts = {
            name: matches.over(self._within(end=Window.currentRow)),
            total_col: matches.over(self._within()),
        }
        counted_df = materialize(self.sliced.withColumns(counts))
        preceding_slices = self._across(Window.unboundedPreceding, -1)
        all_slices = self._across()
        corrections = {
            name: F.sum(name).over(preceding_slices),
            total_col: F.sum(name).over(all_slices),
        }
        columns = {
            name: F.col(name) + F.coalesce(f"_other.{name}", F.lit(0)),
            total_col: F.coalesce(f"_other.{total_col}", total_col),
        }
        return (
            replace(self, source=counted_df, sliced=counted_df)
            ._corrected({name: matches}, corrections, columns)
            .rows
        )

    def _within(
        self,
        start: int = Window.unboundedPreceding,
        end: int = Window.unboundedFollowing,
    ) -> WindowSpec:
        """Return a window over a group's rows within one slice."""
        return (
            Window.partitionBy(SLICE_COLUMN, *self.group_by)
            .orderBy(*self.order_by)
            .rowsBetween(start, end)
        )

    def _across(
        self,
        start: int = Window.unboundedPreceding,
        end: int = Window.unboundedFollowing,
    ) -> WindowSpec:
        """Return a window over a group's partial aggregates, one row per slice."""
        return (
            Window.partitionBy(*self.group_by)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(start, end)
        )

    def _corrected(
        self, partial_aggs: dict, corrections: dict, columns: dict
    ) -> RangeSlices:
        """Aggregate each group per slice, then add ``columns``, which read the ``corrections`` from ``_other``."""
        join_key = F.struct(SLICE_COLUMN, *self.group_by)
        corrections_df = (
            self.source.groupBy(SLICE_COLUMN, *self.group_by)
            .agg(*(agg_expr.alias(name) for name, agg_expr in partial_aggs.items()))
            .select(
                join_key.alias("_part"),
                F.struct(
                    *(
                        correction.alias(name)
                        for name, correction in corrections.items()
                    )
                ).alias("_other"),
                F.count("*").over(self._across()).alias("_parts"),
            )
            # With a single slice no group crosses a boundary, and the literal lets Catalyst eliminate the join.
            .where(F.lit(self.count > 1) & (F.col("_parts") > 1))
        )
        joined_df = self.sliced.withColumn("_part", join_key).join(
            F.broadcast(corrections_df), "_part", "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(columns).drop("_part", "_other", "_parts"),
        )


def _assign_slice_ids(
    materialized_df: DataFrame, sort_key: Column
) -> tuple[DataFrame, int]:
    """Assign slice ids by binary search over sampled boundaries; return the unshuffled rows and the slice count."""
    conf = materialized_df.sparkSession.conf
    row_count = max(1, materialized_df.count())
    num_slices = int(conf.get("spark.sql.shuffle.partitions"))
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true":
        num_slices = min(num_slices, math.ceil(row_count / SMALL_SLICE_ROWS))
    sliced_df = materialized_df.withColumn(SLICE_COLUMN, F.lit(0))
    if num_slices == 1:
        return sliced_df, num_slices

    sample_df = materialized_df.select(sort_key.alias("key")).sample(
        min(1.0, SAMPLE_PER_SLICE * num_slices / row_count), seed=0
    )
    min_keys_df = (
        sample_df.repartitionByRange(num_slices, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.min("key").alias("key"))
    )
    boundaries = materialize(
        min_keys_df.agg(F.sort_array(F.collect_list("key")))
    ).scalar()
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate_id = F.col(SLICE_COLUMN) + 2**bit
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            F.when(F.get(boundaries, candidate_id) <= sort_key, candidate_id).otherwise(
                F.col(SLICE_COLUMN)
            ),
        )
    return sliced_df, num_slices
