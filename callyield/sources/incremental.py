"""Incrementally written tables. Write cost is proportional to the batch size, and batch writes are idempotent."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.operators.frames import create_empty_df, create_local_df
from callyield.operators.ranking import first_per_group
from callyield.scratch import cached
from callyield.sources.outputs import OutputFolder, glob_paths

BATCHES_PER_SNAPSHOT = 32
MAX_UNINDEXED_BATCHES = 8
KEY_BLOCK_BITS = 12
MAX_BROADCAST_KEYS = 1_000_000

# Auto-assigned batch IDs start here to avoid colliding with those of a stream writing to the same table.
_UNNUMBERED_BATCH_START = 10**12
_INDEX_SCHEMA = "block bigint, batch bigint, file string"


class AppendOnlyTable:
    """An append-only table that stores each key once, even with late or duplicate input.

    New rows are deduplicated against the table itself. This avoids both a watermark, which would drop late rows, and
    unbounded streaming state. An index maps each block of 4,096 consecutive leading key values to its files, so a
    lookup scans only the matching files and the last few unindexed batches, regardless of the table's history.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.batches = folder.batches(name)
        self.schema = schema
        self.keys = list(keys)
        self.index = KeyedTable(
            folder / "_index", name, _INDEX_SCHEMA, ["block", "batch", "file"]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches with an ID lower than ``before``."""
        folders = [
            path
            for batch_id, path in self.batches.versions.items()
            if before is None or batch_id < before
        ]
        return _read_folders(self.batches.spark, folders, self.schema)

    def matching(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the stored rows whose leading key appears in ``rows``.

        The keys of a small batch are broadcast to avoid shuffling the stored rows.
        """
        key = self.keys[0]
        low, high, key_count = rows.agg(F.min(key), F.max(key), F.count(key)).first()
        paths = self._paths_touched(rows, low, high, before) if key_count else []
        in_range_df = _read_folders(self.batches.spark, paths, self.schema).where(
            F.col(key).between(low, high)
        )
        if key_count > MAX_BROADCAST_KEYS:
            return in_range_df
        return in_range_df.join(F.broadcast(rows.select(key)), key, "left_semi")

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if not self.batches.versions:
            return rows
        return rows.join(self.matching(rows), self.keys, "left_anti").select(
            *rows.columns
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows with new keys and return the rows added by the batch. Keys must be unique within ``rows``."""
        return self.insert(self.unseen(rows), batch_id)

    def insert(self, new_rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Like ``append``, but for rows whose keys are known to be new. The input is evaluated only once."""
        if batch_id is None:
            batch_id = max(self.batches.last_version + 1, _UNNUMBERED_BATCH_START)
        return self.batches.write(new_rows, batch_id)

    @cached_property
    def _indexed(self) -> set[int]:
        if not self.index.changes.versions:
            return set()
        return {row.batch for row in self.index.read().where("block IS NULL").collect()}

    def _block(self) -> Column:
        return F.shiftright(F.col(self.keys[0]).cast("bigint"), KEY_BLOCK_BITS).alias(
            "block"
        )

    def _paths_touched(
        self, rows: DataFrame, low: int, high: int, before: int | None
    ) -> list[str]:
        folders = self.batches.versions
        if len(folders.keys() - self._indexed) > MAX_UNINDEXED_BATCHES:
            self._add_to_index(sorted(folders.keys() - self._indexed))
        paths = [
            (batch_id, folders[batch_id]) for batch_id in folders.keys() - self._indexed
        ]
        if self._indexed:
            index_df = self.index.read().where(
                F.col("block").between(low >> KEY_BLOCK_BITS, high >> KEY_BLOCK_BITS)
            )
            files_df = (
                index_df.join(rows.select(self._block()).distinct(), "block")
                .select("batch", "file")
                .distinct()
            )
            paths += [
                (batch_id, f"{folders[batch_id]}/{file}")
                for batch_id, file in files_df.collect()
            ]
        return [path for batch_id, path in paths if before is None or batch_id < before]

    def _add_to_index(self, batch_ids: list[int]) -> None:
        """Index the key blocks in each file. A null-block row marks each batch as indexed, even if it is empty."""
        spark = self.batches.spark
        stored_df = _read_folders(
            spark,
            [self.batches.versions[batch_id] for batch_id in batch_ids],
            self.schema,
        )
        batch_id_col = F.regexp_extract(
            "_metadata.file_path", "/batch([0-9]+)-[^/]*/[^/]*$", 1
        ).cast("bigint")
        markers_df = create_local_df(
            spark, [(None, batch_id, None) for batch_id in batch_ids], self.index.schema
        )
        self.index.merge(
            markers_df.union(
                stored_df.select(self._block(), batch_id_col, "_metadata.file_name")
            ).distinct()
        )
        self._indexed.update(batch_ids)


class KeyedTable:
    """A merge-on-read table with one current row per key, chosen by ``precedence`` and then by latest batch.

    A merge writes only the incoming rows, and readers combine them with the latest snapshot. Changes are compacted
    into a new snapshot every ``BATCHES_PER_SNAPSHOT`` merges so that reads do not slow down as batches accumulate.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
    ):
        self.changes = folder.batches(f"{name}/changes")
        self.snapshots = folder.snapshots(f"{name}/snapshots")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.precedence = list(precedence)

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged."""
        return batch_id in self.changes.versions

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current().drop("_batch")

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the rows, skipping batches already merged. Batch IDs must increase and default to the next ID."""
        batch_id = self.changes.last_version + 1 if batch_id is None else batch_id
        if self.has_merged(batch_id):
            return
        if batch_id < self.changes.last_version:
            raise ValueError(
                f"batch {batch_id} comes after batch {self.changes.last_version}"
            )
        self.changes.write(
            rows.select(
                *self.schema.names, F.lit(batch_id).cast("bigint").alias("_batch")
            ),
            batch_id,
        )
        if len(self._changes_since_snapshot()) >= BATCHES_PER_SNAPSHOT:
            self.snapshots.write(self._current(), batch_id)

    def add(
        self, counts: DataFrame, batch_id: int, derived_cols: Sequence[Column] = ()
    ) -> None:
        """Add a batch's counts (one row per key) to the stored totals and recompute ``derived_cols``."""
        sums = [
            F.sum(name).alias(name) for name in counts.columns if name not in self.keys
        ]
        with cached(counts):
            stored_df = (
                self.read().join(counts, self.keys, "left_semi").select(*counts.columns)
            )
            self.merge(
                counts.union(stored_df)
                .groupBy(*self.keys)
                .agg(*sums)
                .select("*", *derived_cols),
                batch_id,
            )

    def _changes_since_snapshot(self) -> list[str]:
        snapshot_version = self.snapshots.last_version
        return [
            path
            for batch_id, path in self.changes.versions.items()
            if batch_id > snapshot_version
        ]

    def _current(self) -> DataFrame:
        snapshot_paths = (
            [self.snapshots.current_path] if self.snapshots.versions else []
        )
        schema = StructType(list(self.schema)).add("_batch", "long")
        rows = _read_folders(
            self.changes.spark, snapshot_paths + self._changes_since_snapshot(), schema
        )
        return first_per_group(rows, self.keys, [*self.precedence, F.desc("_batch")])


def has_first_batch(folder: OutputFolder) -> bool:
    """Return whether any table in the folder has committed batch 0."""
    return bool(
        glob_paths(
            folder.spark, f"{folder.location}/{{*,*/changes}}/batch00000000-*/_SUCCESS"
        )
    )


def _read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )
