"""Training data for boosting, binned and cached on the executors."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import starmap
from typing import Self

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from callyield.models import boosting_blocks as blocks
from callyield.operators.distributions import cumulative_counts, melt_numeric_columns
from callyield.operators.frames import melt, model_inputs, split_columns_by_type
from callyield.session import run_concurrently

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000

# Margins are re-cached every TREES_PER_CACHE trees and periodically recomputed from the packed rows to keep the lineage
# short. Partitions on a lost executor can then be rebuilt from the input in a few steps, without checkpointing.
TREES_PER_CACHE = 16
CACHES_PER_RESTART = 6


class BoostingRows:
    """Binned features with a 0/1 ``label``, a ``validation`` flag and margins that update as ``steps`` are added.

    This is the only place that uses RDDs, because query planning would otherwise dominate the many short passes.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], max_borders: int):
        rows = rows.select(*model_inputs(rows, features), "label", "validation")
        self.text, numeric_columns = split_columns_by_type(rows, features)
        train_df = rows.where("NOT validation")
        class_counts, categories, borders = run_concurrently(
            rows.sparkSession,
            rows.groupBy("validation", "label").count().collect,
            lambda: _collect_categories(train_df, self.text),
            lambda: _compute_bin_borders(train_df, numeric_columns, max_borders),
        )
        self.sizes = np.zeros((2, 2), np.int64)
        for validation, label, count in class_counts:
            self.sizes[int(validation), label] = count
        self.marks = {
            name: sorted(value for col, value in categories + borders if col == name)
            for name in features
        }

        repartitioned_df = _repartition_for_training(rows, int(self.sizes.sum()))
        packed_rdd = repartitioned_df.mapInArrow(
            partial(blocks.pack, marks=self.marks), blocks.PACKED_SCHEMA
        ).rdd
        self._cached = [
            packed_rdd.mapPartitions(partial(starmap, blocks.unpack)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        ]
        self._caches = self._cached_steps = self._measured_steps = 0
        self.steps: list[blocks.BoostingStep] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for rdd in self._cached:
            rdd.unpersist()

    def sums(
        self,
        trees: Sequence[Sequence[blocks.BinSplit]],
        requests: Sequence[blocks.HistogramRequest],
        l2: float,
    ) -> tuple[np.ndarray, list[float], blocks.HistogramSummaries]:
        """Run one pass and return the losses and validation AUC after each new step, plus the histogram summaries.

        Each histogram is merged and searched by a single task and never reaches the driver; see ``blocks.extracted``.
        """
        if self._measured_steps - self._cached_steps >= TREES_PER_CACHE:
            self._cache_margins()
        update_margins = partial(
            blocks.advanced, steps=self.steps[self._cached_steps : self._measured_steps]
        )
        pass_request = blocks.PassRequest(
            fresh=self.steps[self._measured_steps :],
            trees=trees,
            widths=[len(values) + 1 for values in self.marks.values()]
            + [1 << len(splits) for splits in trees],
            probes=requests,
            class_weights=self.sizes[0].max() / self.sizes[0].clip(1),
            unordered=[name in self.text for name in self.marks],
            l2=l2,
        )
        rdd = (
            self._cached[-1]
            .map(update_margins)
            .mapPartitions(partial(blocks.answer, questions=pass_request))
        )
        if rdd.getNumPartitions() > 1:
            tasks = int(
                np.clip(
                    self.sizes[1].sum() // MIN_ROWS_PER_TASK, 1, rdd.getNumPartitions()
                )
            )
            rdd = (
                rdd.mapPartitionsWithIndex(partial(blocks.dealt, tasks=tasks))
                .partitionBy(tasks, int)
                .values()
            )
        rdd = rdd.mapPartitions(blocks.ranked).mapPartitions(
            partial(blocks.extracted, questions=pass_request)
        )
        results, summary_shards = zip(*rdd.collect())
        (losses, pair_corrections), bands = reduce(blocks.added, results)
        summaries = {
            axes: summary for shard in summary_shards for axes, summary in shard.items()
        }
        self._measured_steps = len(self.steps)
        if len(self._cached) > 2:
            self._cached.pop(1).unpersist()
        return losses, list(map(blocks.auc, bands, pair_corrections)), summaries

    def _cache_margins(self) -> None:
        reset_lineage = self._caches % CACHES_PER_RESTART == 0
        source_rdd, applied_steps = (
            (self._cached[0], 0)
            if reset_lineage
            else (self._cached[-1], self._cached_steps)
        )
        updated_rdd = source_rdd.map(
            partial(
                blocks.advanced, steps=self.steps[applied_steps : self._measured_steps]
            )
        )
        self._cached.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))
        self._caches += 1
        self._cached_steps = self._measured_steps


def _collect_categories(
    rows: DataFrame, columns: Sequence[str]
) -> list[tuple[str, str]]:
    """Collect the distinct (feature, category) pairs. Each gets its own bin; bin 0 is for unseen categories."""
    return melt(rows, columns, "feature").distinct().collect() if columns else []


def _compute_bin_borders(
    rows: DataFrame, columns: Sequence[str], num_bins: int
) -> list[tuple[str, float]]:
    """Compute the upper borders of each column's equal-frequency bins. They are exact, and therefore deterministic."""
    if not columns:
        return []
    counts_df = cumulative_counts(
        melt_numeric_columns(rows, columns), "value", ["feature"]
    )
    is_bin_border = f"{num_bins} * up_to DIV up_to_total > {num_bins} * (up_to - count) DIV up_to_total"
    return counts_df.where(is_bin_border).select("feature", "value").collect()


def _repartition_for_training(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition to one partition per core, using fewer or more if partitions would be too small or too large.

    Every task returns results on every pass, so the partition count must not depend on the number of input files.
    """
    current_partitions = rows.rdd.getNumPartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(row_count // MIN_ROWS_PER_TASK, cores),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > current_partitions
        else rows.coalesce(num_partitions)
    )
