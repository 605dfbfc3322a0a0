"""Check jobs against hand-calculated results for six synthetic contacts and three synthetic profiles."""

import math
from datetime import date, timedelta

import pytest

from callyield.jobs import get_all_jobs
from tests.support.compare import assert_rows
from tests.support.odd_rows import START, make_customer
from tests.support.tables import write_tables

CONTACTS = [
    (
        "contact_id",
        "customer_id",
        "manager_id",
        "job",
        "age",
        "duration",
        "housing",
        "y",
    ),
    (1, 1, 1, "admin.", 20, 400, "no", "yes"),
    (2, 1, 1, "admin.", 30, 100, "yes", "no"),
    (3, 2, 1, "student", 40, 200, "no", "yes"),
    (4, 3, 2, "student", 50, 2000, "no", "no"),
    (5, 1, 2, "admin.", 30, 100, "yes", "no"),
    (6, None, 2, None, None, None, "no", None),
]
LATER = START + timedelta(hours=1)
PROFILES = [
    ("prospect_id", "customer_id", "manager_id", "listed_at", "job", "age", "duration"),
    (10, 1, 1, START, "admin.", 35, 500),
    (20, 1, 2, LATER, "pilot", 15, 50),
    (30, 2, 2, START, "student", 45, 301),
]
SCORES = {"a": [0.9, 0.1, 0.4, 0.6, 0.4, 0.5], "b": [0.5, 0.5, 0.7, 0.2, math.nan]}
DAY, THIRD = date(2024, 3, 10), 100 / 3


def build_customer_records(table, **common_fields):
    return [
        make_customer(**common_fields, **dict(zip(table[0], row))) for row in table[1:]
    ]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    contacts = build_customer_records(CONTACTS, contact_ts=START, loaded_at=START)
    contacts[3]["loaded_at"] += timedelta(days=2)
    # AUC improves until iteration 415, plateaus, and improves again only after early stopping patience is exhausted.
    logs = [
        {
            "iter": step,
            "eval_auc": 0.99 if step > 445 else 0.95 - max(415 - step, 0) / 1e4,
            "passed_ms": 10 * step + 10,
        }
        | {
            "run_id": 1,
            "learn_logloss": 1 / (step + 1),
            "eval_logloss": 1 - step / 1000,
        }
        for step in range(500)
    ]
    scores = [
        {"contact_id": contact_id, "model_name": name, "probability": p}
        for name in SCORES
        for contact_id, p in enumerate(SCORES[name], 1)
    ]
    split = {"feature": "duration", "border": 300.0}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        contacts=contacts,
        prospects=build_customer_records(PROFILES),
        model_scores=scores + scores[:1],
        model_trees=[
            {"tree_id": 7, "splits": [split], "leaves": [-math.log(4), math.log(4)]}
        ],
        model_terms=[
            {
                "term_id": 1,
                "feature": "age",
                "center": 35.0,
                "spread": 10.0,
                "weight": 1.0,
            }
        ],
        training_logs=logs,
        scenarios=[{"scenario_id": 1, "title": "brief", "duration": 0}],
    )


def test_returns_best_and_worst_segments(spark, worked_dir):
    segments_df = get_all_jobs()["best_and_worst_segments"](
        spark, worked_dir, min_contacts=2
    )
    assert_rows(
        segments_df.where("dimension = 'job'"),
        [("job", 2, "student", 50.0, "admin.", THIRD)],
    )


@pytest.mark.parametrize(
    ("exact", "shown"), [(0.97076, (0.9708, 0.9415)), (0.00004, (0.0, 0.9999))]
)
def test_confidence_comes_from_the_unrounded_probability(spark, tmp_path, exact, shown):
    tree = {"tree_id": 1, "splits": [], "leaves": [math.log(exact / (1 - exact))]}
    input_dir = write_tables(
        tmp_path, prospects=build_customer_records(PROFILES[:2]), model_trees=[tree]
    )
    assert_rows(
        get_all_jobs()["predict_customers"](spark, input_dir).select(
            "probability", "confidence"
        ),
        [shown],
    )
