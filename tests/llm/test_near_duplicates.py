import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from callyield.llm import corpus, near_duplicates, shingle_weights
from callyield.llm.components import connected_components
from callyield.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from callyield.llm.weighted_minhash import Sampler
from callyield.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sorted_ids,
    random_text,
)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def count_shingles(words):
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_clusters(texts):
    """Cluster texts by brute force, using the exact weighted Jaccard similarity of every pair."""
    shingle_counts = {
        text: count_shingles(re.findall(r"[^\W_]+", text.lower())) for text in texts
    }
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    smoothed_n = len(shingle_counts) + 1
    idf = {
        shingle: 0.5 + 0.5 * math.log(smoothed_n / count) / math.log(smoothed_n)
        for shingle, count in doc_freqs.items()
    }
    vectors = [
        {
            shingle: count * idf[shingle]
            for shingle, count in shingle_counts[text].items()
        }
        for text in texts
    ]

    def is_near_duplicate(left, right):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return intersection >= 0.8 * (
            sum(left.values()) + sum(right.values()) - intersection
        )

    doc_ids = range(len(texts))
    return reference_connected_components(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if is_near_duplicate(vectors[a], vectors[b])
        ],
    )


def make_near_duplicate_texts():
    """Generate texts through successive small edits so that many pairs fall near the similarity threshold."""
    rng = random.Random(5)
    texts = [random_text(seed, 150) for seed in range(4)]
    texts += ["ho " * 200 + "hum", "ho " * 180, "ho " * 20, "Two words", "two WORDS!"]
    for seed in range(160):
        texts.append(
            replace_random_words(
                rng.choice(texts[:4] + texts[9:]),
                seed,
                rng.choice([0, 1, 2, 2, 3, 3, 4]),
            )
        )
    return texts + [
        random_text(seed, 100) + " " + random_text(0, 60) for seed in range(10, 30)
    ]


def test_minhash_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 700)
    sampler = Sampler(3000)
    weights_a, weights_b = rng.gamma(1, 2, (2, 700)).astype(np.float32)
    weights_a[:100] = weights_b[-100:] = 0
    match_rate = np.mean(
        sampler(shingles[100:], weights_a[100:])
        == sampler(shingles[:-100][::-1], weights_b[:-100][::-1])
    )
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 4)
        monkeypatch.setattr(shingle_weights, "TEXT_BYTES_PER_BUCKET", 20_000)
        monkeypatch.setattr(shingle_weights, "NOMINATING_ONE_IN", 16)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts()
    expected = reference_clusters(texts)
    cluster_sizes = Counter(expected.values())
    results = cluster_near_duplicates(documents(spark, texts)).collect()
    assert sorted(results) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in expected.items()
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 140)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:]),
        (nodes[45], nodes[46]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "one long, other long"), links_per_group=50
    )
    roots = reference_connected_components(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, replace_random_words(random_text(4, 60_000), 1, 100)),
        (8, random_text(1, 30).upper()),
    ]
    docs = documents(spark, rows)
    results = cluster_near_duplicates(docs).collect()
    assert sorted_ids(results) == sorted_ids(rows)
    duplicates = {(row.doc_id, row.class_id) for row in results if row.class_size > 1}
    assert duplicates == {
        (1, 1),
        (2, 1),
        (None, 1),
        (5, 5),
        (6, 6),
        (7, 6),
        (8, 8),
        (None, 8),
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        1,
        3,
        4,
        5,
        5,
        6,
        8,
        2**63 - 1,
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
