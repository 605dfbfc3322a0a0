"""Helpers for reading corpus tables, building row keys, and materializing and joining intermediate results."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from callyield.operators.joins import broadcast_if_small, lookup_join
from callyield.scratch import new_scratch_path

KEY_FIELD = "key struct<doc_id: long, text_key: long>"
MAX_BROADCAST_ROWS = 250_000
MAX_TASKS = 100_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_valid_text(col_name: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as non-null, valid UTF-8."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_valid_text().alias("text")
    )


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_valid_text()).alias("text_key"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to the name until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to shared scratch storage and read them back, letting Spark clean up upstream shuffle files."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.parquet(scratch_path, partitionBy=partition_by, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join to a narrow, materialized lookup table (one row per key) without sending a hot key to one task."""
    return lookup_join(rows, lookup_df, key, spread_by, MAX_BROADCAST_ROWS)


def group_by_partition_id(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group rows by an integer id in [0, num_partitions). Unlike hash partitioning, this balances load across tasks."""
    return rows.repartitionById(min(num_partitions, MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def drop_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the single-column ``keys_df``, preserving all columns."""
    key_col = unique_column_name(docs, "unwanted")
    drop_keys_df = broadcast_if_small(
        materialize(keys_df.toDF(key_col)), MAX_BROADCAST_ROWS
    )
    return docs.join(drop_keys_df, row_key() == F.col(key_col), "left_anti")


def index_array(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
