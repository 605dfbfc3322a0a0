"""Tests for training, saving and scoring the boosted tree and logistic regression models."""

import pickle

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.sql import functions as F

from callyield.features import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from callyield.models import boosting_rows
from callyield.models.boosting import BoostingSettings, fit_trees
from callyield.models.boosting_blocks import ranked
from callyield.models.logistic import fit_logistic
from callyield.models.store import load_logistic, save_features, save_model
from callyield.operators.roc import RankedScores
from callyield.sources.outputs import OutputFolder
from tests.support import plain
from tests.support.tables import read_table_rows


def build_design_matrix(rows, training_rows):
    """Return the features of `rows`, standardised using `training_rows`, followed by an intercept column."""

    def encode_feature(records, feature):
        if feature in NUMERIC_FEATURES:
            return np.array(
                [
                    row[feature] if plain.is_present(row[feature]) else np.nan
                    for row in records
                ],
                float,
            )
        categories, training_categories = (
            ["nan" if row[feature] is None else row[feature] for row in dataset]
            for dataset in (records, training_rows)
        )
        codes = {
            category: code
            for code, category in enumerate(sorted(set(training_categories)))
        }
        return np.array([codes.get(category, -1) for category in categories], float)

    columns = []
    for feature in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES):
        training_values = encode_feature(training_rows, feature)
        stddev = (
            np.nanstd(training_values)
            if np.nanmin(training_values) < np.nanmax(training_values)
            else 1
        )
        columns.append(
            np.nan_to_num(
                (encode_feature(rows, feature) - np.nanmean(training_values)) / stddev
            )
        )
    return np.column_stack([*columns, np.ones(len(rows))])


def fit_reference_logistic_regression(input_dir, balanced=True):
    """Return the labelled contacts, their labels and the exact coefficients minimising the L2-regularised log loss."""
    rows = [
        row
        for row in read_table_rows(input_dir, "contacts")
        if row["y"] in ("yes", "no")
    ]
    x = build_design_matrix(rows, rows)
    y = np.array([row["y"] == "yes" for row in rows])
    weights = 0.5 / np.where(y, y.mean(), 1 - y.mean()) if balanced else 1
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty, gradient
        )
    return rows, y, coefficients


@pytest.fixture(params=["sample_dir", "odd_dir"])
def labelled_dir(request):
    return request.getfixturevalue(request.param)


def test_auc_is_exact_without_collecting_margins(spark, monkeypatch):
    feature_exprs = [f"pmod(hash(id, '{name}'), 100) AS {name}" for name in "abcd"]
    df = spark.range(200_000, numPartitions=4).selectExpr(
        *feature_exprs, "id % 4 > 0 AS validation"
    )
    df = df.withColumn("label", F.expr("int(a + b + c + d > 220)"))
    result_sizes = []
    original_collect = RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    model, history = fit_trees(df, list("abc"), BoostingSettings(max_trees=12, depth=3))
    assert max(result_sizes) < 2 * df.where("validation").count()
    exact_auc = (
        RankedScores.of(model.score(df.where("validation")), []).auc().first().roc_auc
    )
    assert history[len(model.trees) - 1].eval_auc == pytest.approx(exact_auc, abs=1e-12)


def test_ranking_empty_partition_yields_nothing():
    assert list(ranked([])) == []


@pytest.mark.parametrize(
    "count, tasks", [(0, 1), (60_000, 2), (2_000_000, 3), (4_000_001, 5)]
)
def test_repartitions_by_row_count_and_parallelism(spark, monkeypatch, count, tasks):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    repartitioned_df = boosting_rows._repartition_for_training(
        spark.range(count, numPartitions=50), count
    )
    assert (repartitioned_df.rdd.getNumPartitions(), repartitioned_df.count()) == (
        tasks,
        count,
    )


def test_trees_split_on_category_sets_and_leaves_are_scaled_newton_steps(spark):
    df = spark.range(600).selectExpr(
        "chr(97 + id % 6) AS letter", "id >= 300 AS validation"
    )
    df = df.withColumn("label", F.col("letter").isin("a", "d").cast("int"))
    model, _ = fit_trees(df, ["letter"], BoostingSettings(max_trees=1, depth=1))
    leaf_value = 0.05 * (200 * 0.5) / (200 * 0.25 + 3)
    margins_df = (
        model.score(df)
        .select("label", F.expr("ln(probability / (1 - probability))"))
        .distinct()
    )
    assert dict(margins_df.collect()) == pytest.approx({1: leaf_value, 0: -leaf_value})


def test_trees_use_all_categories_of_high_cardinality_feature(spark):
    df = spark.range(6_000).selectExpr(
        "string(id % 1000) AS shop", "id >= 5000 AS validation"
    )
    df = df.withColumn("label", F.pmod(F.hash("shop"), 2))
    model, history = fit_trees(df, ["shop"], BoostingSettings(max_trees=3))
    assert history[0].eval_auc == 1.0
    assert model.score(df).where("(probability > 0.5) <> (label = 1)").isEmpty()


def test_logistic_model_stores_high_cardinality_categories_in_table(spark, tmp_path):
    df = spark.range(3_000).selectExpr(
        "string(1000 + id % 1000) AS shop", "int(id % 1000 > 499) AS label"
    )
    df = df.withColumn("kind", F.lit("a"))
    output = OutputFolder(spark, tmp_path)
    save_features(output, ["shop", "kind"])
    save_model(output, fit_logistic(df, ["shop", "kind"]))
    model = load_logistic(spark, tmp_path)
    assert [term.categories for term in model.terms] == [None, ["a"], None]
    assert model.score(df).where("(probability > 0.5) = (label = 1)").count() == 3_000
