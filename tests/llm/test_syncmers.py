import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from callyield.llm.queries import fingerprint_sensitivity
from callyield.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerSettings,
    fingerprint_documents,
    match_anchors,
    with_anchors,
)
from callyield.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    sorted_ids,
    random_text,
)


def reference_syncmers(tokens, k, s):
    def signed_hash(smer):
        state = 42
        for token in smer:
            state = xxhash.xxh64_intdigest(token.encode(), state)
        return (state ^ 2**63) - 2**63

    positions = []
    for start in range(len(tokens) - k + 1):
        smer_hashes = [
            signed_hash(tokens[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            positions.append(start)
    return positions


def reference_jaccard(left, right):
    syncmer_sets = [
        {
            tuple(text.split()[start : start + 8])
            for start in reference_syncmers(text.split(), 8, 2)
        }
        or {text}
        for text in (left, right)
    ]
    return len(syncmer_sets[0] & syncmer_sets[1]) / len(
        syncmer_sets[0] | syncmer_sets[1]
    )


def run_sensitivity_report(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return fingerprint_sensitivity(spark, str(corpus_dir))


def test_anchors_match_closed_syncmers_with_tied_hashes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("acgé", k=200)) for _ in range(20)]
    results = collect_by_id(
        fingerprint_documents(
            documents(spark, texts), SyncmerSettings(9, 3, CHARACTER_PATTERN)
        )
    )
    for doc_id, text in enumerate(texts):
        positions = [anchor % 2**32 for anchor in results[doc_id].anchors]
        assert positions == reference_syncmers(text, 9, 3)
        assert max(right - left for left, right in zip(positions, positions[1:])) <= 6


def test_matches_shifted_passage_at_correct_offset(spark):
    passage = random_text(1, 100)
    pair_df = create_local_df(
        spark,
        [(passage, f"{random_text(2, 37)} {passage} {random_text(3, 5)}")],
        "one string, other string",
    )
    anchors_df = with_anchors(with_anchors(pair_df, "one", "left"), "other", "right")
    matches = anchors_df.select(match_anchors(F.col("left"), F.col("right"))).first()[0]
    assert matches == [
        (start, start + 37) for start in reference_syncmers(passage.split(), 8, 2)
    ]


def test_report_follows_id_order_across_blocks_without_python_udfs(
    spark, tmp_path, as_if_large
):
    doc_ids = [-(2**63), -257, -256, -1, 0, 1, 255, 256, 257, 10**12, 2**63 - 1]
    texts = [
        random_text(1, 90),
        None,
        "😀é" * 9,
        "",
        "x",
        random_text(2, 50),
        random_text(2, 50),
        random_text(3, 300),
        "a b",
    ]
    texts += [random_text(4, 70)] * 2
    report_df = run_sensitivity_report(spark, tmp_path, list(zip(doc_ids, texts)))
    results, texts = collect_by_id(report_df), [text or "" for text in texts]
    for doc_id, text, next_text in zip(doc_ids, texts, texts[1:] + texts[:1]):
        row, edited_text = (
            results[doc_id],
            text[: len(text) - len(text) // 2] + next_text[: len(text) // 2],
        )
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited_text.encode()).hexdigest(),
        )
        assert (row.near_edited, row.near_next) == (
            reference_jaccard(text, edited_text),
            reference_jaccard(text, next_text),
        )
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited_text)
    assert len({row.fingerprint for row in results.values()}) == len(set(texts))
    assert not any(
        keyword in report_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_handles_edge_cases_single_row_and_empty_input(spark, tmp_path):
    filtered_df = fingerprint_documents(documents(spark, EDGE_CASE_ROWS)).where(
        "fingerprint > ''"
    )
    assert sorted_ids(filtered_df.collect()) == sorted_ids(EDGE_CASE_ROWS)
    results = run_sensitivity_report(spark, tmp_path / "odd", EDGE_CASE_ROWS).collect()
    assert sorted_ids(results) == sorted_ids(EDGE_CASE_ROWS) and all(
        None not in row[1:] for row in results
    )
    assert [
        row.near_next
        for row in run_sensitivity_report(
            spark, tmp_path / "one", ["all alone"]
        ).collect()
    ] == [1.0]
    assert run_sensitivity_report(spark, tmp_path / "none", []).collect() == []
