"""Tests for the toxicity model. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest

from callyield.llm.corpus import read_corpus_table
from callyield.llm.ordinal import SparseRows, fit_ordinal
from callyield.llm.toxicity import fit_toxicity
from callyield.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    sorted_ids,
    random_text,
)

INSULTS = ["blarg", "snorf", "grumb", "zorch"]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, level double").selectExpr(
        "*", "1 AS text", "1 AS grade"
    )


def make_graded_text(seed, grade):
    return " ".join(
        [
            random_text(seed, 80),
            *random.Random(seed).choices(INSULTS, k=[0, 2, 6, 16][grade]),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [make_graded_text(seed, seed % 4) for seed in range(400)])
    edge_case_labels = [
        (None, 3.0),
        (0, None),
        (4, float("nan")),
        (3, 0.0),
        (10**6, 9.0),
    ]
    return fit_toxicity(
        docs,
        make_labels_df(
            spark, [(seed, float(seed % 4)) for seed in range(400)] + edge_case_labels
        ),
        "level",
    )


def test_fit_ordinal_recovers_known_parameters():
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    fitted_params = fit_ordinal(
        SparseRows(*np.nonzero(inputs), inputs.ravel(), inputs.shape),
        grades,
        penalty=0.01,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.06
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    predictions = collect_by_id(
        model.grade(
            documents(
                spark, [make_graded_text(1000 + seed, seed % 4) for seed in range(200)]
            )
        )
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean([row.grade == doc_id % 4 for doc_id, row in predictions.items()]) > 0.95
    )
    assert (
        np.mean([abs(row.severity - doc_id % 4) for doc_id, row in predictions.items()])
        < 0.15
    )


def test_binary_labels_are_graded_by_term_frequency(spark):
    docs = documents(
        spark, [make_graded_text(seed, [0, 1, 3][seed % 3]) for seed in range(180)]
    )
    fitted_model = fit_toxicity(
        docs,
        make_labels_df(spark, [(seed, float(seed % 3 > 0)) for seed in range(150)]),
        "level",
    )
    predictions = collect_by_id(fitted_model.grade(docs))
    assert [predictions[seed].grade for seed in range(150, 180)] == [0, 1, 2] * 10


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    predictions = collect_by_id(
        model.grade(
            documents(
                spark,
                [
                    random_text(7, 30_000),
                    random_text(7, 30_000) + " " + make_graded_text(8, 3),
                ],
            )
        )
    )
    assert [predictions[0].toxic, predictions[1].toxic] == [False, True]


def test_predicts_held_out_sample_labels(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    fitted_model = fit_toxicity(docs, labels_df.where("doc_id % 4 > 0"), "toxic")
    holdout_df = fitted_model.grade(docs).join(
        labels_df.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    outcomes = [(row.toxic, row.truth) for row in holdout_df.collect()]
    assert outcomes.count((True, False)) <= 1
    assert outcomes.count((True, True)) >= outcomes.count((False, True))


def test_edge_case_rows_and_empty_input(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, make_graded_text(1, 3))])
    predictions = model.grade(docs).collect()
    assert sorted_ids(row for row in predictions if not row.toxic) == sorted_ids(
        EDGE_CASE_ROWS
    )
    assert [row.severity for row in predictions if row.doc_id in (1, 2, 3, 4)] == [
        0.0
    ] * 4
    assert model.drop_toxic(docs).columns == docs.columns and model.drop_toxic(
        docs
    ).count() == len(EDGE_CASE_ROWS)
    assert model.grade(documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [(5, 1.0), (6, 1.0)]])
def test_drops_nothing_with_fewer_than_two_grades(spark, rows):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert fit_toxicity(docs, make_labels_df(spark, rows), "level").drop_toxic(
        docs
    ).count() == len(EDGE_CASE_ROWS)
