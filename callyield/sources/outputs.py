"""Storage for job output tables.

Each write goes to a new folder and is committed by Spark's ``_SUCCESS`` marker, so a failed job never exposes partial
output. A table that is overwritten on each run is then renamed to ``<output>/<table>``, where any tool can read just
the latest rows; the previous version is archived under ``<output>/_earlier``. An incremental table is a folder of
numbered batches. Nothing is ever deleted. Each table supports a single writer at a time.
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from callyield.scratch import new_scratch_path
from callyield.session import run_concurrently

log = logging.getLogger(__name__)

FormatOptions = Mapping[str, str | bool]

PARQUET: FormatOptions = {"format": "parquet"}
CSV: FormatOptions = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TSV: FormatOptions = {**CSV, "sep": "\t"}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system that Spark can read."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


class VersionedTable:
    """A table stored as one numbered folder per committed write."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self.spark = spark
        self.path = path
        self.prefix = prefix

    @cached_property
    def versions(self) -> dict[int, str]:
        """A mapping from each committed version to its folder."""
        markers = glob_paths(self.spark, f"{self.path}/{self.prefix}[0-9]*-*/_SUCCESS")
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {
            int(folder.rpartition(f"/{self.prefix}")[2].partition("-")[0]): folder
            for folder in folders
        }

    @property
    def last_version(self) -> int:
        """The highest committed version, or -1 if there is none."""
        return max(self.versions, default=-1)

    @property
    def current_path(self) -> str:
        """The path of the highest committed version."""
        return self.versions[self.last_version]

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        options: FormatOptions = PARQUET,
    ) -> DataFrame:
        """Write the rows as ``version`` (default: the next one) unless already committed, and read it back."""
        version = self.last_version + 1 if version is None else version
        if version not in self.versions:
            folder = f"{self.path}/{self.prefix}{version:08d}-{uuid.uuid4().hex[:8]}"
            rows.write.save(folder, **options, **_SUCCESS_MARKER_OPTIONS)
            self.versions[version] = folder
            log.info("wrote %s", folder)
        return self.spark.read.load(
            self.versions[version], schema=rows.schema, **options
        )


class OutputFolder:
    """The named tables of one job. Without a location they go to a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark))

    def __truediv__(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, f"{self.location}/{name}")

    def snapshots(self, name: str) -> VersionedTable:
        """Return a snapshot table, in which only the highest version is current. It need not exist yet."""
        return VersionedTable(self.spark, f"{self.location}/{name}", "v")

    def batches(self, name: str) -> VersionedTable:
        """Return an incremental table, in which each write appends a batch. It need not exist yet."""
        return VersionedTable(self.spark, f"{self.location}/{name}", "batch")

    def paths(self, name: str) -> list[str]:
        """Return the current data folders of an incremental or published table, or an empty list if never written."""
        if batches := self.batches(name).versions:
            return list(batches.values())
        fs, marker = _resolve_hadoop_path(
            self.spark, f"{self.location}/{name}/_SUCCESS"
        )
        return [f"{self.location}/{name}"] if fs.exists(marker) else []

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self.paths(name))

    def read(self, name: str, options: FormatOptions = PARQUET) -> DataFrame:
        """Read the table's current contents."""
        if not (paths := self.paths(name)):
            raise FileNotFoundError(f"no complete table at {self.location}/{name}")
        return self.spark.read.load(paths, **options)

    def publish(
        self, name: str, rows: DataFrame, options: FormatOptions = PARQUET
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        table_path = f"{self.location}/{name}"
        write_id = time.strftime("%Y%m%dT%H%M%S-", time.gmtime()) + uuid.uuid4().hex[:8]
        rows.write.save(
            f"{self.location}/_staging/{name}-{write_id}",
            **options,
            **_SUCCESS_MARKER_OPTIONS,
        )
        if self.paths(name) == [table_path]:
            _rename(
                self.spark,
                table_path,
                f"{self.location}/_earlier/{name}/until-{write_id}",
            )
        _rename(self.spark, f"{self.location}/_staging/{name}-{write_id}", table_path)
        log.info("wrote %s", table_path)
        return self.spark.read.load(table_path, schema=rows.schema, **options)

    def publish_small(
        self, name: str, rows: DataFrame, options: FormatOptions = PARQUET
    ) -> DataFrame:
        """Publish a table as a single file. Use for tables whose size is independent of the input, such as models."""
        return self.publish(name, rows.coalesce(1), options)

    def publish_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and publish independent tables concurrently."""
        tasks = [
            lambda name=name: self.publish(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_concurrently(self.spark, *tasks)))
