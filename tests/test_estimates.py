"""Tests that sketches, confidence intervals and random samples stay within their documented error bounds."""

import numpy as np
import pytest

from callyield.features import NUMERIC_FEATURES
from callyield.functions.measures import POSITIVE_CLASS_METRICS
from callyield.operators.frames import create_local_df
from callyield.operators.roc import RankedScores, bounded_auc
from callyield.plans import evaluation, profiling, segments
from callyield.sources.outputs import OutputFolder
from callyield.statements import load_statements
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.tables import run_query, read_table_rows, write_tables


def get_outcomes_by_model(input_dir):
    """Return (actual, predicted) boolean pairs keyed by model name, then by contact ID."""
    labels = {
        row["contact_id"]: row["y"] == "yes"
        for row in read_table_rows(input_dir, "contacts")
        if row["y"] in ("yes", "no")
    }
    outcomes = {}
    for contact_id, model, probability in map(
        dict.values, read_table_rows(input_dir, "model_scores")
    ):
        if contact_id in labels and probability is not None and 0 <= probability <= 1:
            outcomes.setdefault(model, {})[contact_id] = (
                labels[contact_id],
                probability >= 0.5,
            )
    return outcomes


def measured(pairs):
    """Compute precision, recall and F1 from (actual, predicted) pairs."""
    y_true, y_pred = np.array(pairs).T
    true_positives = int((y_true & y_pred).sum())
    return [
        float(true_positives / denom) if denom else 0.0
        for denom in (y_pred.sum(), y_true.sum(), (y_pred.sum() + y_true.sum()) / 2)
    ]


def assert_near_quantile(value, values, quantile, rank_error):
    values = np.array(values)
    assert (values < value).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= value).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_quartiles(spark, data_dir):
    contacts = read_table_rows(data_dir, "contacts")
    result = profiling.approx_numeric_summary(spark, data_dir).collect()
    assert sorted(row.feature for row in result) == sorted(NUMERIC_FEATURES)
    for feature, count, min_value, *quartiles, max_value in result:
        values = [row[feature] for row in contacts if plain.is_present(row[feature])]
        assert (count, min_value, max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for value, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(value, values, quantile, 0.001)
            assert (value is None) == (count == 0)


def test_approx_medians(spark, data_dir):
    query = "SELECT job, y, list(duration) FROM contacts WHERE job NOTNULL AND duration NOTNULL AND y IN ('yes', 'no')"
    grouped_rows = run_query(data_dir, f"{query} GROUP BY ALL").to_pylist()
    groups = {(job, y): values for job, y, values in map(dict.values, grouped_rows)}
    result = segments.approx_duration_medians(spark, data_dir).collect()
    assert {(row.job, row.y): row.calls for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        assert_near_quantile(row.median_duration, groups[row.job, row.y], 0.5, 0.001)


def test_approx_distinct_customer_counts(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT dimension, value, count(*), count(DISTINCT customer_id),
            count(DISTINCT customer_id) FILTER (y = 'yes')
        FROM (SELECT *, 'all' AS "all" FROM contacts) UNPIVOT (value FOR dimension IN ("all", job, month))
        WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    result = sorted(segments.approx_distinct_customers(spark, data_dir).collect())
    for got, want in zip(
        result, (tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert got[:3] == want[:3]
        assert got[3:] == pytest.approx(want[3:], rel=0.03)


def test_duplicate_rows_do_not_affect_distinct_customer_counts(spark, tmp_path):
    contacts = [
        {"contact_id": key, "customer_id": key, "y": "yes"} for key in range(60_000)
    ]
    estimates = [
        segments.approx_distinct_customers(
            spark, write_tables(tmp_path, num_files, contacts=contacts)
        ).first()[3:]
        for num_files in (1, 5)
    ]
    assert estimates[0] == estimates[1] == pytest.approx((60_000, 60_000), rel=0.03)


def test_auc_bounds_contain_exact_auc(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_query(data_dir, load_statements()["roc_auc"]).to_pylist()
    )
    for row, (*model_and_counts, auc) in zip(
        sorted(evaluation.approx_roc_auc(spark, data_dir).collect()), exact, strict=True
    ):
        assert list(row[:3]) == model_and_counts
        assert (
            row.auc_low
            <= min(auc, row.roc_auc)
            <= max(auc, row.roc_auc)
            <= row.auc_high
            <= row.auc_low + 0.002
        )


def test_scores_too_close_for_bins_are_ranked_exactly(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=600)
    scores = 0.4 + (rng.normal(size=600) + labels) * 1e-9
    rows = [("close", *pair) for pair in zip(labels.tolist(), scores.tolist())] + [
        ("one class", 1, 0.2)
    ]
    result = bounded_auc(
        create_local_df(spark, rows, "model string, label int, probability double"),
        ["model"],
        0.002,
    )
    expected = [
        ("close", *[plain.auc(labels, scores)] * 3),
        ("one class", None, None, None),
    ]
    assert_rows(result.drop("positives", "negatives"), expected)


def test_confidence_intervals_match_bootstrap(spark, data_dir):
    outcomes = get_outcomes_by_model(data_dir)
    rng = np.random.default_rng(0)
    intervals_df = evaluation.metric_confidence_intervals(spark, data_dir)
    result = {(row.model_name, row.metric): row for row in intervals_df.collect()}
    assert len(result) == 3 * len(outcomes)
    for model, pairs in outcomes.items():
        pairs = np.array(list(pairs.values()))
        bootstrap_metrics = np.array(
            [measured(rng.choice(pairs, len(pairs))) for _ in range(2_000)]
        ).T
        for metric, estimate, values in zip(
            POSITIVE_CLASS_METRICS, measured(pairs), bootstrap_metrics
        ):
            row = result[model, metric]
            assert row.estimate == pytest.approx(estimate)
            assert [row.ci_low, row.ci_high] == pytest.approx(
                np.quantile(values, [0.025, 0.975]), abs=values.std() / 2
            )


def test_small_sample_metrics_are_exact(spark, data_dir, tmp_path):
    outcomes = get_outcomes_by_model(data_dir)
    draws = evaluation.small_sample_draws(spark, data_dir, tmp_path).collect()
    assert sorted(row[:2] for row in draws) == [
        (model, draw) for model in sorted(outcomes) for draw in range(1, 101)
    ]
    assert len({tuple(row.contact_ids) for row in draws}) == len(draws)
    for row in draws:
        pairs = [outcomes[row.model_name][contact_id] for contact_id in row.contact_ids]
        assert row.contact_ids == sorted(set(row.contact_ids)) and len(pairs) == 200
        assert row[3:] == pytest.approx(
            (sum(label for label, _ in pairs), *measured(pairs))
        )

    expected_spread = []
    for model in outcomes:
        for metric in POSITIVE_CLASS_METRICS:
            values = np.array([row[metric] for row in draws if row.model_name == model])
            stats = [
                values.mean(),
                values.std(ddof=1),
                *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
            ]
            expected_spread.append((model, metric, 100, *map(float, stats)))
    assert_rows(OutputFolder(spark, tmp_path).read("spread"), expected_spread)
    assert_rows(evaluation.small_sample_spread(spark, data_dir), expected_spread)


@pytest.mark.parametrize(
    ("counts", "published"),
    [
        ((835, 1086, 93, 6224), (0.8569, 0.4347, 0.8998, 0.5862)),
        ((876, 1059, 52, 6251), (0.8651, 0.4527, 0.9440, 0.6119)),
    ],
)
def test_scorecard_matches_published_metrics(spark, counts, published):
    label_score_pairs = [(1, 0.5), (0, 0.9), (1, 0.4999), (0, 0.0)]
    rows = [
        pair for pair, count in zip(label_score_pairs, counts) for _ in range(count)
    ]
    scores_df = create_local_df(spark, rows, "label int, probability double")
    assert_rows(
        RankedScores.of(scores_df, []).scorecard().drop("roc_auc"),
        [(*counts, *published)],
    )
