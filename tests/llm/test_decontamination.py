import random
import re

import duckdb
import pytest

from callyield.llm import decontamination
from callyield.llm.decontamination import (
    WinnowingSettings,
    drop_contaminated,
    find_contamination,
)
from callyield.llm.queries import benchmark_overlap, load_sql
from callyield.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    sorted_ids,
    random_text,
)
from tests.support.compare import assert_table
from tests.support.history import steps_run


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string").selectExpr(
        "*", "1 AS words", "1 AS length"
    )


def reference_overlap(words, items):
    matched_positions, matched_ids = set(), set()
    for item_id, item_words in items:
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return matched_positions, sorted(matched_ids)


@pytest.mark.parametrize(
    ("sizes", "broadcast_bytes"),
    [([10, 11, 25, 40], 1 << 20), ([3, 4, 7, 9, 12, 30], 1 << 20), ([4, 8, 25], 0)],
)
def test_finds_all_matching_windows_with_tied_hashes(
    spark, monkeypatch, sizes, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(len(sizes))
    items = [(9 + i, rng.choices("ab", k=size)) for i, size in enumerate(sizes)]
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(300)] + [
        words for _, words in items
    ]
    docs = documents(spark, [", ".join(words).upper() for words in texts])
    results = collect_by_id(
        find_contamination(
            docs,
            make_benchmark_df(spark, [(key, " ".join(words)) for key, words in items]),
        )
    )
    for doc_id, words in enumerate(texts):
        row = results[doc_id]
        assert (
            {pos for span in row.spans for pos in range(*span)},
            row.item_ids,
        ) == reference_overlap(words, items)
        assert row.n_words == len(words)
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )


def test_report_matches_reference_sql_without_python_udfs(spark, tiny_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{tiny_dir}/{name}.parquet").create_view(name)
    report_df = benchmark_overlap(spark, tiny_dir)
    assert_table(report_df, conn.sql(load_sql("benchmark_overlap")).to_arrow_table())
    assert not any(
        keyword in report_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_handles_edge_cases_and_empty_input(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, "..."),
            (None, random_text(1, 30)),
            (3, random_text(2, 12)),
            (3, random_text(2, 12)),
        ],
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    results = find_contamination(docs, benchmark_df).collect()
    assert sorted_ids(results) == sorted_ids(EDGE_CASE_ROWS)
    matches = sorted((row.spans, row.item_ids) for row in results if row.spans)
    assert matches == [([(0, 12)], ["3"])] * 2 + [([(0, 30)], [])]

    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns and clean_df.count() == len(EDGE_CASE_ROWS) - 3
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []


def test_scans_documents_once(spark, tiny_dir):
    with steps_run(spark) as plan_nodes:
        benchmark_overlap(spark, tiny_dir).collect()
    assert (
        sum(
            bool(re.match(r"FileScan parquet \[doc_id#\w+,text#", node.text))
            for node in plan_nodes
        )
        == 1
    )


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    chars = [*map(chr, range(256)), "\u2003", "\u212a", "😀"]
    texts = [f"{char}ONE{char}{char}Two{char}" for char in chars] + [
        "éK",
        "Ék",
        "é\u212a",
    ]
    results = collect_by_id(
        find_contamination(
            documents(spark, texts),
            make_benchmark_df(spark, [(1, "one two"), (2, "ék")]),
        )
    )
    expected = [
        (2, ["1"]) if char.isascii() and not char.isalnum() else (1, [])
        for char in chars
    ]
    expected += [(1, ["2"]), (1, []), (1, [])]
    assert [
        (results[doc_id].n_words, results[doc_id].item_ids)
        for doc_id in range(len(texts))
    ] == expected


@pytest.mark.parametrize(
    "items", [[], [(1, random_text(2, 12)), (2, random_text(1, 2))]]
)
def test_returns_one_word_count_per_edge_case_row(spark, items):
    word_counts_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, items)
    ).select("doc_id", "n_words")
    expected = zip(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS),
        [0, 0, 0, 0, 30, 0, 40, 40, 12, 7, 1, 60_000],
        strict=True,
    )
    assert sorted(map(tuple, word_counts_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    "settings",
    [
        WinnowingSettings(),
        WinnowingSettings(4, 4),
        WinnowingSettings(3, 1),
        WinnowingSettings(40, 33),
    ],
)
def test_winnowing_runs_outside_lambdas_and_deduplicates_fingerprints(spark, settings):
    text = random_text(1, 300)
    windows, max_gaps = decontamination._benchmark_windows(
        make_benchmark_df(spark, [(1, text)]), settings
    )
    hits_df = decontamination._hits(
        documents(spark, [text]), windows, max_gaps, settings.window
    )
    plan = hits_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lambdafunction(") == 1

    max_gap = max_gaps[settings.gram]
    positions = sorted(row.position for row in hits_df.collect())
    gaps = [
        right - left
        for left, right in zip([-1, *positions], [*positions, 300 - settings.gram + 1])
    ]
    assert 1 <= min(gaps) and max(gaps) <= max_gap
    assert len(positions) < 1.2 * 300 * 2 / (max_gap + 1)
