"""Corpus word counts and per-document aggregation of word-level values."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import chunk_batches, find
from callyield.llm.corpus import KEY_FIELD, row_key, materialize, select_texts
from callyield.llm.words import Words

Splitter = Callable[[pa.Array], Words]

MAX_COMMON_WORDS = 1 << 20
CHUNKS_PER_MERGE = 16
WORDS_PER_BATCH = 1 << 16


def word_counts(
    docs: DataFrame, split: Splitter, subset: Column | None = None
) -> DataFrame:
    """Count each ``word`` in all documents (``occurrences``) and in those matching ``subset`` (``chosen``)."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split(chunk["text"])
        in_subset = np.repeat(
            chunk["chosen"].to_numpy(zero_copy_only=False), words.sizes
        )
        total_counts = np.bincount(words.codes)
        subset_counts = np.bincount(words.codes[in_subset], minlength=len(total_counts))
        return pa.record_batch(
            {
                "word": words.distinct,
                "occurrences": total_counts,
                "chosen": subset_counts,
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(
            pa.Table.from_batches,
            batched(map(count_chunk, chunk_batches(batches)), CHUNKS_PER_MERGE),
        ):
            merged = counts.group_by("word", use_threads=False).aggregate(
                [("occurrences", "sum"), ("chosen", "sum")]
            )
            yield from merged.rename_columns(counts.column_names).to_batches(
                WORDS_PER_BATCH
            )

    flagged_df = select_texts(docs).select(
        "text",
        F.lit(True if subset is None else subset).eqNullSafe(True).alias("chosen"),
    )
    partial_df = flagged_df.mapInArrow(
        count_partition, "word string, occurrences long, chosen long"
    )
    return partial_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("chosen").alias("chosen")
    )


class WordSums:
    """Sums word-level ``value_columns`` per document and computes additional ``metrics`` in the same pass.

    ``vocabulary`` is a materialized table of every ``word`` in the documents, with its ``occurrences`` and other
    columns. Up to ``max_common_words`` of the most frequent words are broadcast. The rest are joined, which keeps hot
    keys out of the join. The limit affects only the query plan, never the result. Words are matched by 64-bit hash.

    ``metrics`` maps a DDL field ("name type") to a function. Each function receives a tokenized batch and the
    vocabulary rows of its distinct words, which are null for rare (non-broadcast) words. ``measured`` is materialized
    and partitioned by ``part``, a column of the documents.
    """

    def __init__(
        self,
        docs: DataFrame,
        split: Splitter,
        vocabulary: DataFrame,
        value_columns: Sequence[str],
        metrics: Mapping[str, Callable[[Words, pa.RecordBatch], np.ndarray | pa.Array]],
        part: Column | int = 0,
        max_common_words: int = MAX_COMMON_WORDS,
    ):
        self._values = value_columns
        self._keyed = vocabulary.withColumn("word_key", F.xxhash64("word")).drop("word")
        common_df = self._keyed.where(
            _top_words_filter(vocabulary, max_common_words)
        ).drop("occurrences")
        sorted_table = common_df.toArrow().sort_by("word_key")
        columns = {
            name: sorted_table[name].combine_chunks() for name in common_df.columns
        }
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
            pa.record_batch(columns)
        )

        def compute_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = broadcast_lookup.value
            for chunk in chunk_batches(batches):
                words = split(chunk["text"])
                order = np.argsort(words.hashes)
                idx = np.empty_like(order)
                idx[order] = find(lookup["word_key"].to_numpy(), words.hashes[order])
                matched, rare = lookup.take(
                    pa.array(idx, mask=idx < 0)
                ), np.flatnonzero((idx < 0)[words.codes])
                rare_keys = pa.ListArray.from_arrays(
                    np.searchsorted(rare, words.offsets),
                    words.hashes[words.codes[rare]],
                )
                sums = {
                    name: words.sums(matched[name].fill_null(0).to_numpy())
                    for name in value_columns
                }
                stats = {
                    field.split()[0]: metric_fn(words, matched)
                    for field, metric_fn in metrics.items()
                }
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "rare": rare_keys,
                        **sums,
                        **stats,
                        "part": chunk["part"],
                    }
                )

        fields = [
            KEY_FIELD,
            "rare array<long>",
            *(f"{name} double" for name in value_columns),
            *metrics,
            "part int",
        ]
        texts_df = select_texts(docs).select(
            row_key().alias("key"), "text", F.lit(part).alias("part")
        )
        self.measured = materialize(
            texts_df.mapInArrow(compute_metrics, ", ".join(fields)), partition_by="part"
        )

    def totals(self) -> DataFrame:
        """Return each document's ``key``, sums (as doubles) and metrics."""
        rare_df = (
            self.measured.where(F.size("rare") > 0)
            .select("key", "rare")
            .distinct()
            .select("key", F.explode("rare").alias("word_key"))
            .join(self._keyed, "word_key")
            .groupBy("key")
            .agg(*(F.sum(name).alias(f"rare_{name}") for name in self._values))
        )
        sums = {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in self._values
        }
        return (
            self.measured.join(rare_df, "key", "left")
            .withColumns(sums)
            .drop("rare", "part", *rare_df.columns[1:])
        )


def _top_words_filter(vocabulary: DataFrame, max_words: int) -> Column:
    """Build a filter for at most ``max_words`` top words, using a frequency histogram with eight bins per doubling."""
    log_bin = F.floor(F.log2("occurrences") * 8)
    cumulative_count = 0
    for bin_id, word_count in sorted(
        vocabulary.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_count += word_count
        if cumulative_count > max_words:
            return log_bin > bin_id
    return F.lit(True)
