"""Tests for file scoring, threshold tuning and feature contributions. All customers and lines are synthetic."""

import math
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from callyield.features import FEATURES
from callyield.plans import scoring, serving
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.odd_rows import START, make_customer, make_export_line, odd_tables
from tests.support.tables import read_table_rows, write_tables


def get_expected_decisions(input_dir):
    trees = read_table_rows(input_dir, "model_trees")
    rows = read_table_rows(input_dir, "contact_lines")
    raw_lines = {(row["file_id"], row["line_no"]): row["raw_line"] for row in rows}
    for (file_id, line_no), raw_line in raw_lines.items():
        status, features = plain.parse_line_by_header(
            raw_lines.get((file_id, 1), ""), raw_line
        )
        if line_no > 1 and status == "ok":
            p = plain.tree_probability(trees, features)
            yield file_id, line_no, status, "YES" if p >= 0.5 else "NO", round(
                p, 4
            ), round(2 * abs(p - 0.5), 4)
        elif line_no > 1 and status != "blank":
            yield file_id, line_no, status, None, None, None


def test_every_delivered_line_is_scored_or_rejected(spark, data_dir):
    assert_rows(
        scoring.score_delivered_files(spark, data_dir), get_expected_decisions(data_dir)
    )


def test_columns_are_resolved_by_name_and_rerun_overwrites_output(
    spark, odd_dir, tmp_path
):
    features = make_customer(duration=640)
    reversed_features = dict(reversed(make_customer(duration=640).items()))
    files = [
        [plain.HEADER, make_export_line(features)],
        [
            "\N{BYTE ORDER MARK}" + ";".join([*reversed_features, '"a;note"']) + "\r",
            make_export_line(reversed_features),
            "cut",
        ],
        [plain.HEADER + ";credit_default", make_export_line(features) + ";no"],
        [plain.HEADER.replace("age", "Age"), make_export_line(features)],
    ]
    lines = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "received_at": START,
            "raw_line": raw_line,
        }
        for file_id, file in enumerate(files)
        for line_no, raw_line in enumerate(file, 1)
    ]
    scoring.score_delivered_files(spark, odd_dir, tmp_path / "out")
    input_dir = write_tables(tmp_path, contact_lines=lines)
    result = sorted(
        scoring.score_delivered_files(
            spark, input_dir, tmp_path / "out", odd_dir
        ).collect()
    )
    assert [row.status for row in result] == [
        "ok",
        "ok",
        "field_count",
        "bad_header",
        "bad_header",
    ]
    assert result[0][1:] == result[1][1:]
    assert pq.read_table(tmp_path / "out/predictions").select(FEATURES).to_pylist() == [
        features,
        features,
    ]
    assert {"prediction": "rejected", "lines": 3} in pq.read_table(
        tmp_path / "out/prediction_counts"
    ).to_pylist()


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_best_threshold_is_saved_for_later_runs(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    trees = read_table_rows(input_dir, "model_trees")
    contacts = read_table_rows(input_dir, "contacts")
    labeled_scores = [
        (plain.tree_probability(trees, row), row["y"])
        for row in contacts
        if row["y"] in ("yes", "no")
    ]

    def f1(threshold_pct):
        selected_labels = [y for p, y in labeled_scores if p >= threshold_pct / 100]
        return Fraction(
            2 * selected_labels.count("yes"),
            len(selected_labels) + sum(y == "yes" for _, y in labeled_scores) or 1,
        )

    best_pct = max(range(101), key=f1) if labeled_scores else 50
    scores = {
        row["prospect_id"]: plain.tree_probability(trees, row)
        for row in read_table_rows(input_dir, "prospects")
    }
    decisions = {
        prospect_id: "YES" if p >= best_pct / 100 else "NO"
        for prospect_id, p in scores.items()
    }
    expected = [
        (
            prospect_id,
            best_pct,
            float(f1(best_pct)),
            round(p, 4),
            decisions[prospect_id],
            (p >= best_pct / 100) != (p >= 0.5),
        )
        for prospect_id, p in scores.items()
    ]
    assert_rows(scoring.tune_and_apply_threshold(spark, input_dir, tmp_path), expected)
    for options in ({"model_dir": tmp_path / "model"}, {"threshold": best_pct / 100}):
        predictions_df = scoring.predict_customers(spark, input_dir, **options)
        assert_rows(
            predictions_df.select("prospect_id", "prediction"), decisions.items()
        )


def test_predict_requests_use_custom_threshold(spark, odd_dir):
    responses_df = serving.serve_predict_requests(spark, odd_dir, threshold=0.0).where(
        "status = 200"
    )
    assert {row.will_subscribe for row in responses_df.collect()} == {True}


def test_contributions_match_brute_force_shapley_values(spark, tmp_path):
    splits = [
        ("age", 30.0, None),
        ("job", None, ["student", "nan"]),
        ("age", 54.0, None),
        ("duration", 200.0, None),
    ]
    splits = [
        dict(zip(("feature", "border", "categories"), split))
        for split in [*splits, ("height", 1.0, None)]
    ]
    leaves = np.random.default_rng(1).normal(size=32).tolist()
    trees = [
        {"tree_id": depth, "splits": splits[-depth:], "leaves": leaves[: 2**depth]}
        for depth in (3, 5)
    ]
    contacts = odd_tables()["contacts"][:60]
    prospects = odd_tables()["prospects"][:12]
    split_features = ["age", "job", "duration"]

    def mean_log_odds(prospect, coalition):
        probabilities = [
            plain.tree_probability(
                trees, row | {name: prospect[name] for name in coalition}
            )
            for row in contacts
        ]
        return sum(math.log(p / (1 - p)) for p in probabilities) / len(probabilities)

    def get_expected_row(prospect):
        contributions = dict.fromkeys(FEATURES, 0.0)
        for order in permutations(split_features):
            for pos, name in enumerate(order):
                contributions[name] += (
                    mean_log_odds(prospect, order[: pos + 1])
                    - mean_log_odds(prospect, order[:pos])
                ) / 6
        return (
            prospect["prospect_id"],
            mean_log_odds(prospect, []),
            mean_log_odds(prospect, split_features),
            list(contributions.values()),
        )

    input_dir = write_tables(
        tmp_path / "full", contacts=contacts, prospects=prospects, model_trees=trees
    )
    assert_rows(
        scoring.prospect_feature_contributions(spark, input_dir),
        map(get_expected_row, read_table_rows(input_dir, "prospects")),
    )
    input_dir = write_tables(
        tmp_path / "bare", contacts=[], prospects=prospects, model_trees=trees
    )
    assert scoring.prospect_feature_contributions(spark, input_dir).isEmpty()
