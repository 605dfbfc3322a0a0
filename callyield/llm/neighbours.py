"""Look up the next document in id order without a global window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.llm.corpus import MAX_BROADCAST_ROWS, row_key, materialize, select_texts
from callyield.operators.joins import broadcast_if_small, lookup_join
from callyield.operators.ranking import with_row_number

BLOCK_BITS = 8
MAX_BLOCK_ROWS = 1024
HASH_BLOCK_BITS = 48


def partition_into_blocks(docs: DataFrame) -> DataFrame:
    """Partition ``doc_id`` and ``text`` into blocks of 256 consecutive ids for use with ``lead_in_block``.

    Each block ends with an overlap row, flagged ``guest``: a copy of the next block's first document, wrapping around
    after the last block. Drop these rows after the last use of ``lead_in_block``. Null ids sort first, and ties are
    broken by text hash.
    """
    keyed = _with_block(select_texts(docs).withColumn("key", row_key()))
    block_starts = materialize(
        with_row_number(
            keyed.groupBy("block").agg(F.min("key").alias("key")), ["block"]
        )
    )
    next_position = F.col("position") % max(block_starts.count(), 1) + 1
    previous_blocks = block_starts.select(
        next_position.alias("position"), F.col("block").alias("host")
    )
    overlaps = materialize(
        block_starts.join(previous_blocks, "position").select("key", "host")
    )

    assignments = F.posexplode(F.array_compact(F.array("block", "host"))).alias(
        "seat", "block"
    )
    joined = keyed.join(broadcast_if_small(overlaps, MAX_BROADCAST_ROWS), "key", "left")
    return (
        joined.select("doc_id", "text", "key", assignments)
        .withColumn("guest", F.col("seat") == 1)
        .drop("seat")
    )


def lead_in_block(column: str) -> Column:
    """Return the next document's value of ``column``. Apply to the output of ``partition_into_blocks``."""
    return F.lead(column).over(Window.partitionBy("block").orderBy("guest", "key"))


def _with_block(keyed: DataFrame) -> DataFrame:
    """Add a ``block`` column based on the id range.

    Ranges skewed by duplicate or null ids are split further by id and text hash, which keeps the blocks in key order.
    """
    with_range = keyed.withColumn(
        "ids", F.struct(F.shiftright("doc_id", BLOCK_BITS).alias("range"))
    )
    skewed_ranges = materialize(
        with_range.groupBy("ids")
        .agg((F.count("*") > MAX_BLOCK_ROWS).alias("crowded"))
        .where("crowded")
    )
    sub_block = F.struct(
        "doc_id", F.shiftright("key.text_key", HASH_BLOCK_BITS).alias("hashes")
    )
    flagged = lookup_join(
        with_range, skewed_ranges, "ids", "key", MAX_BROADCAST_ROWS, "left"
    )
    return flagged.withColumn(
        "block",
        F.struct("ids.range", F.when(F.col("crowded"), sub_block).alias("part")),
    )
