"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one text. They never contribute to an intersection, so weighted Jaccard similarity needs
only their total weight. A vector therefore stores its shared shingles and a single ``private`` weight. All postings
are shuffled once for counting, and only the shared ones are shuffled back. Both shuffles use packed arrays, and the
number of buckets scales with the corpus size.

Hot shingles, which occur in very many texts, would skew their buckets. They are counted up front using partial
aggregation, and their postings are partitioned by text key. Sampling only selects the hot shingle candidates: it
affects how a posting is partitioned, never its weight.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import (
    changes,
    chunk_batches,
    combine_hashes,
    find,
    sizes_to_offsets,
    pack_arrays,
    concat_ranges,
    find_runs,
    unpack_arrays,
)
from callyield.llm.corpus import group_by_partition_id
from callyield.llm.words import split_normalized_words

TEXT_BYTES_PER_BUCKET = 6 << 20
SORT_BITS = 46
NOMINATING_ONE_IN = 256
MAX_HOT_SHINGLES = 1 << 20
SHINGLE_BATCH_SCHEMA = "bucket int, texts binary, sizes binary, shingles binary, counts binary, frequencies binary"
VECTOR_SCHEMA = (
    "text_key long, shingles binary, weights binary, shared double, private double"
)


@dataclass(frozen=True)
class TfIdfSettings:
    """Weight each shingle of ``words`` words by its count times ``idf_floor + (1 - idf_floor) log(N / df) / log(N)``.

    N is the number of distinct texts plus one, and df is the shingle's document frequency. A floor of 0 gives standard
    TF-IDF, where a text copied thousands of times with small edits is so outweighed by those edits that its
    near-duplicates no longer match. By default, the most common shingle has half the weight of the rarest.
    """

    words: int = 5
    idf_floor: float = 0.5

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 <= self.idf_floor <= 1:
            raise ValueError("words must be positive and idf_floor between 0 and 1")

    def idf(self, frequencies: np.ndarray | int, n_texts: int) -> np.ndarray:
        """Return the IDF weight of a single occurrence."""
        return 1 - (1 - self.idf_floor) * np.log(frequencies) / math.log(n_texts + 1)


@dataclass(frozen=True)
class Postings:
    """Parallel arrays of text key, shingle hash, term frequency and document frequency (0 if not yet known).

    Each text has a header posting with its text key as the shingle, its total shingle count, and a frequency of 1.
    """

    texts: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    frequencies: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> "Postings":
        return Postings(*(column[chosen] for column in vars(self).values()))

    @classmethod
    def of_texts(cls, chunk: pa.RecordBatch, length: int) -> "Postings":
        """Build postings for a batch of texts. A text with 1 to ``length`` words yields a single shingle."""
        words = split_normalized_words(chunk["text"])
        n_shingles = np.where(
            words.sizes > 0, np.maximum(words.sizes - length + 1, 1), 0
        )
        offsets = sizes_to_offsets(words.sizes + length)
        padded = np.zeros(offsets[-1] + length, np.int64)
        padded[concat_ranges(offsets[:-1], words.sizes)] = words.hashes[words.codes]
        shingles = combine_hashes(
            padded[shift : shift + offsets[-1]] for shift in range(length)
        )[concat_ranges(offsets[:-1], n_shingles)]

        text_indices = np.repeat(np.arange(len(n_shingles)), n_shingles)
        shingles = shingles[
            np.argsort(text_indices << SORT_BITS | shingles & ((1 << SORT_BITS) - 1))
        ]
        starts, counts = find_runs(text_indices, shingles)
        keys = chunk["text_key"].to_numpy()
        header_indices = np.searchsorted(
            text_indices[starts], np.arange(len(n_shingles))
        )
        return cls(
            np.insert(keys[text_indices[starts]], header_indices, keys),
            np.insert(shingles[starts], header_indices, keys),
            np.insert(counts.astype(np.int32), header_indices, n_shingles),
            np.insert(np.zeros(len(starts), np.float32), header_indices, 1),
        )

    @classmethod
    def of_parcels(cls, packed_postings: pa.Table) -> "Postings":
        """Deserialize postings from rows produced by ``parcels``."""
        return cls(
            np.repeat(
                unpack_arrays(packed_postings["texts"], np.int64),
                unpack_arrays(packed_postings["sizes"], np.int32),
            ),
            unpack_arrays(packed_postings["shingles"], np.int64),
            unpack_arrays(packed_postings["counts"], np.int32),
            unpack_arrays(packed_postings["frequencies"], np.float32).copy(),
        )

    def parcels(self, n_buckets: int) -> pa.RecordBatch:
        """Serialize to one row per bucket, partitioning by text key if the frequency is known, otherwise by shingle."""
        partition_keys = np.where(self.frequencies > 0, self.texts, self.shingles).view(
            np.uint64
        )
        buckets = ((partition_keys >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        sorted_postings = self[order]
        bounds = np.append(np.flatnonzero(changes(buckets)), len(buckets))
        starts, sizes = find_runs(buckets, sorted_postings.texts)
        run_bounds = np.searchsorted(starts, bounds)
        return pa.record_batch(
            {
                "bucket": buckets[bounds[:-1]].astype(np.int32),
                "texts": pack_arrays(sorted_postings.texts[starts], run_bounds),
                "sizes": pack_arrays(sizes.astype(np.int32), run_bounds),
                "shingles": pack_arrays(sorted_postings.shingles, bounds),
                "counts": pack_arrays(sorted_postings.counts, bounds),
                "frequencies": pack_arrays(sorted_postings.frequencies, bounds),
            }
        )


def map_vectors(
    texts: DataFrame,
    size: tuple[int, int],
    settings: TfIdfSettings,
    min_shared_fraction: float,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the ``VECTOR_SCHEMA`` vectors that share at least ``min_shared_fraction`` of their weight.

    ``texts`` holds the ``text_key`` and ``text`` of distinct texts, and ``size`` is their (row count, total bytes).
    """
    n_texts, n_bytes = size
    n_buckets = max(1, math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET))
    hot_shingles = texts.sparkSession.sparkContext.broadcast(
        _hot_shingle_frequencies(texts, settings.words)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, frequencies = hot_shingles.value
        for chunk in chunk_batches(batches):
            postings = Postings.of_texts(chunk, settings.words)
            hot_indices = find(shingles, postings.shingles)
            postings.frequencies[hot_indices >= 0] = frequencies[
                hot_indices[hot_indices >= 0]
            ]
            yield postings.parcels(n_buckets)

    def count_document_frequencies(packed_postings: pa.Table) -> pa.Table:
        postings = Postings.of_parcels(packed_postings)
        order = np.argsort(postings.shingles)
        starts, sizes = find_runs(postings.shingles[order])
        needs_count = (sizes > 1) & (postings.frequencies[order[starts]] == 0)
        postings.frequencies[
            order[concat_ranges(starts[needs_count], sizes[needs_count])]
        ] = np.repeat(sizes[needs_count], sizes[needs_count])
        return pa.table(
            postings[np.flatnonzero(postings.frequencies)].parcels(n_buckets)
        )

    def build_and_map_vectors(packed_postings: pa.Table) -> pa.Table:
        postings = Postings.of_parcels(packed_postings)
        postings = postings[np.argsort(postings.texts)]
        is_header = postings.shingles == postings.texts
        headers = postings[is_header]
        entries = postings[~is_header]
        text_indices = (np.cumsum(changes(postings.texts)) - 1)[~is_header]
        weights = (entries.counts * settings.idf(entries.frequencies, n_texts)).astype(
            np.float32
        )
        sizes, shared_weight, shared_counts = (
            np.bincount(text_indices, values, len(headers.texts))
            for values in (None, weights, entries.counts)
        )
        private_weight = headers.counts - shared_counts
        is_eligible = (sizes > 0) & (
            shared_weight >= min_shared_fraction * (shared_weight + private_weight)
        )
        vectors = pa.table(
            {
                "text_key": headers.texts[is_eligible],
                "shingles": pack_arrays(
                    entries.shingles[is_eligible[text_indices]],
                    sizes_to_offsets(sizes[is_eligible]),
                ),
                "weights": pack_arrays(
                    weights[is_eligible[text_indices]],
                    sizes_to_offsets(sizes[is_eligible]),
                ),
                "shared": shared_weight[is_eligible].astype(np.float64),
                "private": private_weight[is_eligible].astype(np.float64),
            }
        )
        return func(vectors)

    postings_df = texts.mapInArrow(emit_postings, SHINGLE_BATCH_SCHEMA)
    counted_df = group_by_partition_id(postings_df, "bucket", n_buckets).applyInArrow(
        count_document_frequencies, SHINGLE_BATCH_SCHEMA
    )
    return group_by_partition_id(counted_df, "bucket", n_buckets).applyInArrow(
        build_and_map_vectors, schema
    )


def _hot_shingle_frequencies(
    texts: DataFrame, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles found by sampling, and their exact document frequencies across all texts."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"shingle": Postings.of_texts(chunk, length).shingles}
            )

    sample_df = texts.where(F.pmod("text_key", NOMINATING_ONE_IN) == 0).mapInArrow(
        emit_shingles, "shingle long"
    )
    hot_df = (
        sample_df.groupBy("shingle")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    shingles = np.sort(hot_df.toArrow()["shingle"].to_numpy())
    if not len(shingles):
        return shingles, shingles
    candidates = texts.sparkSession.sparkContext.broadcast(shingles)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidates.value), np.int64)
        for chunk in chunk_batches(batches):
            indices = find(candidates.value, Postings.of_texts(chunk, length).shingles)
            counts += np.bincount(indices[indices >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"shingle": candidates.value[counts > 0], "texts": counts[counts > 0]}
        )

    frequencies_df = (
        texts.mapInArrow(count_candidates, "shingle long, texts long")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
    )
    frequency_table = frequencies_df.toArrow().sort_by("shingle")
    return frequency_table["shingle"].to_numpy(), frequency_table["texts"].to_numpy()
