"""Helpers for reading tables as streams and running streaming queries."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callyield.session import run_concurrently
from callyield.sources.incremental import AppendOnlyTable, has_first_batch
from callyield.sources.outputs import OutputFolder, glob_paths
from callyield.sources.tables import stream_table

FILES_PER_BATCH_SETTING = "spark.callyield.stream.filesPerBatch"
INTERVAL_SETTING = "spark.callyield.stream.interval"

BatchWriter = Callable[[DataFrame, int], object]


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table with its declared schema, limiting each micro-batch to the configured number of files."""
    return stream_table(
        spark, data_dir, name, int(spark.conf.get(FILES_PER_BATCH_SETTING, "4096"))
    )


def start(
    stream: DataFrame,
    folder: OutputFolder,
    write_batch: BatchWriter,
    output_mode: str,
    name: str = "main",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``write_batch`` and checkpoints to ``<folder>/progress/<name>``.

    The query stops after processing all available data unless a trigger interval is set in the session config.
    An interrupted batch is replayed on restart, so ``write_batch`` must be idempotent.
    """
    checkpoints = folder / "progress"
    if has_first_batch(folder) and not glob_paths(folder.spark, checkpoints.location):
        raise ValueError(
            f"{folder.location} holds batches but no record of progress; new ones would pass for stored"
        )
    interval = folder.spark.conf.get(INTERVAL_SETTING, None)
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start(checkpointLocation=(checkpoints / name).location)
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def run(
    stream: DataFrame,
    folder: OutputFolder,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Start a job's only query and wait for it to terminate."""
    await_queries(start(stream, folder, write_batch, output_mode))


class JoinSide(NamedTuple):
    """One side of a streaming join, stored in the table ``name``. ``prepare`` must return rows with unique ``keys``."""

    name: str
    stream: DataFrame
    keys: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def run_join(
    left: JoinSide,
    right: JoinSide,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    folder: OutputFolder,
    write_batch: Callable[[DataFrame, DataFrame, int], object],
) -> None:
    """Join two streams on their leading key, with no limit on the delay between matching rows.

    A native stream-stream join would have to drop late rows or keep unbounded state on the executors. Instead, each
    side is deduplicated into a table, and each batch is joined with the stored rows that match its join keys.
    ``write_batch`` receives the batch's new left rows, the newly joined rows and the batch ID.
    """
    tables: dict[str, AppendOnlyTable] = {}

    def append_side(
        side: JoinSide, batch_df: DataFrame, batch_id: int
    ) -> tuple[AppendOnlyTable, DataFrame]:
        side_df = side.prepare(
            batch_df.where(F.isnotnull(side.name)).select(f"{side.name}.*")
        )
        table = tables.setdefault(
            side.name, AppendOnlyTable(folder, side.name, side_df.schema, side.keys)
        )
        return table, table.append(side_df, batch_id)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = run_concurrently(
            folder.spark,
            *(partial(append_side, side, batch_df, batch_id) for side in (left, right)),
        )
        (left_table, new_left), (right_table, new_right) = results
        joined_df = join_fn(new_left, right_table.matching(new_left))
        if batch_id > 0:
            joined_df = joined_df.unionByName(
                join_fn(left_table.matching(new_right, before=batch_id), new_right)
            )
        write_batch(new_left, joined_df, batch_id)

    left_stream, right_stream = (
        side.stream.select(F.struct("*").alias(side.name)) for side in (left, right)
    )
    run(
        left_stream.unionByName(right_stream, allowMissingColumns=True),
        folder,
        join_batch,
    )
