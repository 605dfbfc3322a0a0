import math
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callyield.llm.attention import Architecture, Network, Windows, init_parameters
from callyield.llm.language_model import LanguageModel, score_documents
from callyield.llm.queries import language_model_scores, load_sql
from callyield.llm.subwords import TiktokenVocabulary
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, sorted_ids
from tests.support.compare import assert_table
from tests.support.tables import read_table_rows

ARCHITECTURE = Architecture(
    width=6, hidden=8, classes=5, overlap=3, stride=4, windows_per_step=8
)
SIZE = 7


def random_network():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in init_parameters(ARCHITECTURE, SIZE, 0).items()
    }
    return Network(
        {**parameters, "emissions": np.exp(4 * parameters["emissions"])}, ARCHITECTURE
    )


def test_each_token_and_eos_is_a_target_exactly_once():
    doc_lengths = [0, 1, 3, 4, 5, 8, 23]
    token_ids = np.arange(sum(doc_lengths))
    offsets = np.cumsum([0, *doc_lengths])
    windows = Windows.over(token_ids, offsets, 99, ARCHITECTURE)
    all_targets = np.concatenate(
        [
            targets[mask]
            for _, targets, mask in windows.steps(np.arange(len(windows.starts)))
        ]
    )
    assert all_targets.tolist() == np.insert(token_ids, offsets[1:], 99).tolist()


def test_probabilities_sum_to_one_and_ignore_future_tokens():
    network = random_network()
    inputs = np.array(
        [[1, 2, 3, 4, 5, 6, 0], [1, 2, 3, 4, 5, 2, 2], [2, 2, 3, 4, 5, 6, 0]]
    )
    probs = np.stack(
        [
            network.probabilities(inputs, np.full(12, target))
            for target in range(SIZE + 1)
        ],
        axis=1,
    )
    assert probs.sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert probs[:2] == pytest.approx(probs[4:6]) and probs[2] != pytest.approx(
        probs[6]
    )
    assert probs[0] != pytest.approx(probs[8])


def test_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, SIZE, (3, 7))
    targets = rng.integers(0, SIZE, 12)
    mask = np.arange(12) < 10
    gradients, input_gradients, _ = network.gradients(inputs, targets, mask)
    gradients["embeddings"] = np.eye(SIZE + 1)[inputs.ravel()].T @ input_gradients
    for name, gradient in gradients.items():
        direction = 1e-6 * rng.normal(size=gradient.shape)
        losses = []
        for step in (1, -2, 1):
            network.parameters[name] += step * direction
            losses.append(-np.log(network.probabilities(inputs, targets))[mask].sum())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_score_is_independent_of_other_texts_in_batch():
    network = random_network()
    token_ids = np.random.default_rng(2).integers(0, SIZE, 90)
    [unbatched_score] = network.score(token_ids[11:70], np.array([0, 59]))
    assert network.score(token_ids, np.array([0, 11, 70, 90]))[1] == pytest.approx(
        unbatched_score
    )


def test_attention_learns_context_from_training_rows_only(spark):
    rng = random.Random(1)
    train_pairs = {"cat": "milk", "dog": "bone", "bird": "seed"}

    def generate_text(foods):
        return " ".join(
            f"{animal} wants {foods[animal]}"
            for animal in rng.choices(list(foods), k=400)
        )

    mismatched_pairs = dict(zip(train_pairs, ["bone", "seed", "milk"]))
    texts = [generate_text(train_pairs) for _ in range(601)] + [
        generate_text(mismatched_pairs) for _ in range(600)
    ]
    scores = collect_by_id(
        score_documents(documents(spark, texts, 2), F.col("doc_id") < 600)
    )
    assert scores[600].base_score == pytest.approx(scores[601].base_score, rel=0.01)
    assert scores[601].score < 2 * scores[600].score
    assert 1.3 * 400 * math.log10(1 / 3) < scores[600].score < 400 * math.log10(1 / 3)


def test_unigram_baseline_matches_reference_sql(spark, tiny_dir):
    docs = read_table_rows(tiny_dir, "documents")
    is_training = {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 7 != 2 for doc in docs
    }
    conn = duckdb.connect()
    conn.register(
        "documents",
        pa.Table.from_pylist(
            [doc | {"training": is_training[doc["doc_id"]]} for doc in docs]
        ),
    )
    expected = conn.sql(load_sql("unigram_scores")).to_arrow_table()
    scores_df = language_model_scores(spark, tiny_dir)
    assert_table(scores_df.select(*expected.column_names), expected)
    assert {row.doc_id: not row.held_out for row in scores_df.collect()} == is_training


def test_handles_edge_cases(spark):
    scores = score_documents(
        documents(spark, EDGE_CASE_ROWS), F.col("doc_id") > 1
    ).collect()
    assert sorted_ids(scores) == sorted_ids(EDGE_CASE_ROWS)
    assert all(
        -math.inf < row.score < 0 and -math.inf < row.base_score < 0 for row in scores
    )
    assert {
        (row.n_tokens, row.n_known, row.n_subwords)
        for row in scores
        if row.doc_id in (1, 2, 3)
    } == {(1, 1, 1)}


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(documents(spark, ["the end"]), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    vocabulary = TiktokenVocabulary("byte_bpe_multi_50k.tiktoken")
    untrained = Network(
        init_parameters(Architecture(), vocabulary.size, 0), Architecture()
    )
    assert row.score == pytest.approx(
        untrained.score(vocabulary.encode(" the end"), np.array([0, 2]))[0]
    )
    model = LanguageModel(vocabulary, Architecture(), untrained.parameters)
    assert model.score(documents(spark, ["The\nend"])).first().score == pytest.approx(
        row.score
    )
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
