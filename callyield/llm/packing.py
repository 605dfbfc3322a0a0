"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first. Among the sequences that satisfy all three limits, each piece goes to the one that
minimizes the weighted residual norm (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Pieces are hash-partitioned into pools of several thousand, so each pool reflects the corpus's length distribution.
Pools are packed independently, which takes one shuffle and costs about one partially filled sequence per pool.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import (
    chunk_batches,
    sizes_to_offsets,
    pack_arrays,
    concat_ranges,
    occurrence_indices,
)
from callyield.llm.corpus import group_by_partition_id, select_texts
from callyield.llm.subwords import HuggingFaceVocabulary, WordEncoder
from callyield.llm.words import split_lowercase_with_punctuation

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
POOL_DOCUMENTS = 16_384
POOL_TEXT_BYTES = 16 << 20
POOL_SHIFT = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, documents and attention cost, and their weights in the residual norm.

    ``attention`` is a fraction of the cost of a single full-length piece. A piece that exceeds this limit on its own
    is placed in a separate sequence rather than split further.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("every capacity must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = "word_bpe_49k.json",
    eos_id: int = 0,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (within the sequence, with no gaps between pieces).

    ``eos_id`` is appended to each document's token ids, so a null or empty text is one token. Only documents longer
    than a sequence are split. Ties are broken by hash between equal-length pieces and by creation order between
    sequences, so the result does not depend on the input partitioning. Duplicate rows and rows with null ids are all
    packed. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts(docs)
    n_rows, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_pools = max(
        1,
        math.ceil(n_rows / POOL_DOCUMENTS),
        math.ceil((n_bytes or 0) / POOL_TEXT_BYTES),
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pool, [("length", "descending"), ("lot", "ascending")]
        ).to_numpy()
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        sequence_ids[order], offsets[order] = best_fit(
            pool["length"].to_numpy()[order], capacity
        )
        assigned = pool.append_column(
            "sequence_id", [sequence_ids + (key[0].as_py() << POOL_SHIFT)]
        )
        return assigned.append_column("offset", [offsets]).drop_columns(["lot", "pool"])

    pieces = _pieces(
        texts, HuggingFaceVocabulary(tokenizer_file), eos_id, capacity.tokens
    )
    hashed = pieces.withColumn("lot", F.xxhash64("doc_id", "piece", "lot"))
    grouped = group_by_partition_id(
        hashed.withColumn("pool", F.pmod("lot", n_pools).cast("int")), "pool", n_pools
    )
    return grouped.applyInArrow(
        pack_pool, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    The output columns are ``sequence_id``, the concatenated token ``ids``, ``doc_ids`` and ``lengths``.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        token_ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's zero-based sequence id and offset in that sequence."""
    limits = np.array(
        [
            capacity.tokens,
            capacity.documents,
            int(capacity.attention * capacity.tokens**2),
        ]
    )
    scales = np.array(capacity.weights) / np.maximum(limits, 1.0) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, :n_sequences] >= demand[0])
        remaining = residuals[:, candidates] - demand[:, None]
        feasible = np.flatnonzero((remaining[1] >= 0) & (remaining[2] >= 0))
        if len(feasible):
            sequence_id = candidates[
                feasible[
                    np.argmin(
                        scales @ np.square(remaining[:, feasible], dtype=np.float64)
                    )
                ]
            ]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece], offsets[piece] = (
            sequence_id,
            capacity.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets


def _pieces(
    texts: DataFrame, vocabulary: HuggingFaceVocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_length`` tokens.

    The ``lot`` column is a salt that differs even between duplicate rows, which spreads them across pools.
    """
    encode_by_word = vocabulary.works_by_word()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = WordEncoder(vocabulary), Counter()
        for chunk in chunk_batches(batches):
            if encode_by_word:
                token_ids, offsets = encoder(
                    split_lowercase_with_punctuation(chunk["text"])
                )
            else:
                token_ids, offsets = vocabulary.encode_texts(chunk["text"].to_pylist())
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": lengths,
                "ids": pack_arrays(
                    np.insert(token_ids, offsets[1:], eos_id), sizes_to_offsets(lengths)
                ),
            }
            checksums = list(map(zlib.crc32, columns["ids"].to_pylist()))
            salts = (
                occurrence_indices(zip(columns["doc_id"].to_pylist(), checksums), seen)
                << 32
                | checksums
            )
            yield pa.record_batch({**columns, "lot": salts})

    return texts.mapInArrow(tokenize, f"{PIECE_SCHEMA}, lot long")
