import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callyield.llm import packing
from callyield.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from callyield.llm.queries import packed_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support.compare import assert_rows
from tests.support.tables import read_table_rows


def reference_chunks(rows, tokenizer_file="word_bpe_49k.json", max_length=2048):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, chunk_index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def group_into_sequences(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_best_fit_selects_feasible_sequence_with_smallest_residual_norm():
    capacity = SequenceCapacity(100, 4, 0.4, (1.0, 0.7, 0.9))
    limits = (100, 4, 4000)
    lengths = np.sort(np.random.default_rng(1).geometric(0.04, 400).clip(1, 100))[::-1]
    residuals = []
    for length, sequence_id, offset in zip(lengths, *best_fit(lengths, capacity)):
        remaining = [
            (tokens - length, slots - 1, cost - length**2)
            for tokens, slots, cost in [*residuals, limits]
        ]
        norms = [
            sum(w * (r / c) ** 2 for w, r, c in zip(capacity.weights, residual, limits))
            for residual in remaining
        ]
        feasible = [i for i in range(len(residuals)) if min(remaining[i]) >= 0]
        assert sequence_id == min(
            feasible, key=norms.__getitem__, default=len(residuals)
        )
        assert offset == 100 - length - remaining[sequence_id][0]
        residuals[sequence_id : sequence_id + 1] = [remaining[sequence_id]]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_tokenization(spark, file):
    rng = random.Random(1)
    fragments = [
        *" \n\x1c.,'sTé5Σİ",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{NO-BREAK SPACE}",
        "'ll",
        "...",
    ]
    fragments += [
        "<|endoftext|>",
        "J",
        "\N{COMBINING CARON}",
        "I",
        "\N{COMBINING DOT ABOVE}",
    ]
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 2**63 - 1]
    rows += [(100 + i, "".join(rng.choices(fragments, k=30))) for i in range(400)]
    chunks_df = pack_documents(documents(spark, rows), file)
    assert_rows(chunks_df.drop("sequence_id", "offset"), reference_chunks(rows, file))


def test_packs_sample_documents_near_optimally(spark, sample_dir):
    chunks = packed_pieces(spark, sample_dir).collect()
    expected = reference_chunks(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_into_sequences(chunks).values()
    ]
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths) / 2048
    )


def test_pools_are_balanced_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_DOCUMENTS", 100)
    rows = [(doc_id, random_text(doc_id % 50, doc_id % 90)) for doc_id in range(400)]
    results = [
        sorted(pack_documents(documents(spark, rows, num_partitions)).collect())
        for num_partitions in (1, 4)
    ]
    assert results[0] == results[1]
    duplicate_chunks = pack_documents(
        documents(spark, [(1, "the same row")] * 400, 1)
    ).collect()
    assert (
        np.bincount([chunk.sequence_id >> 32 for chunk in duplicate_chunks]).max() < 150
    )


def test_assemble_sequences_concatenates_chunks_in_order(spark):
    chunks_df = pack_documents(
        documents(spark, [random_text(seed, seed) for seed in range(40)]),
        capacity=SequenceCapacity(64),
    )
    expected = [
        (
            sequence_id,
            b"".join(chunk.ids for chunk in chunks),
            [chunk.doc_id for chunk in chunks],
            [chunk.length for chunk in chunks],
        )
        for sequence_id, chunks in group_into_sequences(chunks_df.collect()).items()
    ]
    assert_rows(assemble_sequences(chunks_df), expected)


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
