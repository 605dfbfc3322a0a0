"""Tests for the generic operators, using data independent of the campaign schema."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callyield.operators import profile
from callyield.operators.distributions import correlations, exact_quantiles
from callyield.operators.encoding import MAX_INLINE_CATEGORIES, CategoryEncoder
from callyield.operators.frames import collect_at_most, create_local_df
from callyield.operators.ranking import (
    top_n_per_group,
    with_row_number_by_id,
    with_rank,
)
from callyield.operators.roc import RankedScores
from callyield.operators.sampling import (
    apportion,
    zero_hit_probability,
    draw_repeated_samples,
    stratified_holdout,
    sampling_hash,
)
from callyield.operators.slices import SLICE_COLUMN, RangeSlices
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with a hot key on half of the rows, a null key and one very frequent value."""
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.choice(["hot", "hot", None, f"g{rng.randrange(50)}"]),
            rng.choice([5, rng.randrange(100)]),
        )
        for key in range(4_000)
    ]
    return create_local_df(spark, rows, "key bigint, team string, value int")


@pytest.mark.parametrize("ascending", [False, True])
def test_range_slices_match_window_functions(skewed, ascending):
    group_window = Window.partitionBy("team")
    ordered_window = group_window.orderBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        F.max("value").over(ordered_window),
        F.lag("value").over(ordered_window),
    )
    slices = RangeSlices.of(skewed, ["key"], ["team"], ascending).with_running_sums(
        sum="value"
    )
    slices = slices.with_running_max("highest", F.col("value")).with_previous(
        "before", F.col("value")
    )
    assert_rows(slices.rows, expected_df.collect())


@pytest.mark.parametrize("ascending", [False, True])
def test_hot_key_is_distributed_across_slices(skewed, ascending):
    slice_sizes_df = (
        RangeSlices.of(skewed, ["key"], ["team"], ascending)
        .sliced.groupBy(SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < skewed.count() / 5


@pytest.mark.parametrize("size", [0, 600])
def test_materialised_roc_steps_match_reference_curve_and_auc(spark, size):
    rng = random.Random(2)
    edge_case_scores = [None, math.nan, -0.0, 0.0, 0.5, 0.5, 1.0]
    labels = {
        None: [0, 0, 1],
        "both": [0, 1],
        "only no": [0],
        "only yes": [1],
        "unlabelled": [None],
    }
    teams = rng.choices(list(labels), k=size)
    rows = [
        (
            team,
            rng.choice([rng.random(), rng.choice(edge_case_scores)]),
            rng.choice(labels[team]),
        )
        for team in teams
    ]
    scores_df = create_local_df(
        spark, rows, "team string, probability double, label int"
    )
    ranked_scores = RankedScores.of(scores_df, ["team"]).traced()
    assert_rows(
        ranked_scores.scorecard(),
        RankedScores(ranked_scores.slices).scorecard().collect(),
    )

    step = F.struct("pos", "neg")
    descending_window = Window.partitionBy("team").orderBy(F.desc("probability"))
    counts_df = scores_df.groupBy("team", "probability").agg(
        F.expr("sum(label) AS pos"), F.expr("sum(1 - label) AS neg")
    )
    rates = {
        name: F.sum(name).over(descending_window)
        / F.sum(name).over(Window.partitionBy("team"))
        for name in ("neg", "pos")
    }
    is_corner = F.lag(step).over(descending_window).isNull() | ~step.eqNullSafe(
        F.lead(step).over(descending_window)
    )
    corners_df = (
        counts_df.where("team IS NULL OR team = 'both'")
        .withColumns({"turns": is_corner, **rates})
        .where("turns")
    )
    expected_df = corners_df.select(
        "team",
        F.row_number().over(descending_window),
        F.col("probability").cast("string"),
        "neg",
        "pos",
    )
    points_df = ranked_scores.curve().where("point > 0")
    assert_rows(
        points_df.withColumn("threshold", F.col("threshold").cast("string")),
        expected_df.collect(),
    )


def test_ties_share_rank_across_slices(skewed):
    expected_df = skewed.select("*", F.rank().over(Window.orderBy(F.desc("value"))))
    assert_rows(with_rank(skewed, "value", "key"), expected_df.collect())


def test_row_numbers_by_id_are_consecutive(spark):
    ids = sorted(
        {-(2**63), 2**63 - 1, *range(-5_000, 9_000, 3), *range(10**9, 10**12, 10**9)}
    )
    df = create_local_df(spark, [(key,) for key in reversed(ids)], "key bigint")
    assert_rows(
        with_row_number_by_id(df, "key"),
        [(key, row_number) for row_number, key in enumerate(ids, 1)],
    )


def test_top_n_per_group_is_complete_for_large_n(skewed):
    ranked_df = skewed.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("team").orderBy("value", "key")),
    )
    assert_rows(
        top_n_per_group(skewed, ["team"], ["value", "key"], 1_500),
        ranked_df.where("position <= 1500").collect(),
    )


def test_quantiles_interpolate(skewed):
    levels = {"lowest": 0.0, "third": 1 / 3, "high": 0.9, "highest": 1.0}
    expected_df = skewed.groupBy("team").agg(
        F.count("*"), *(F.percentile("value", level) for level in levels.values())
    )
    assert_rows(
        exact_quantiles(skewed, "value", ["team"], levels), expected_df.collect()
    )


def test_correlation_is_numerically_stable_with_large_offset(spark):
    noise = np.random.default_rng(3).normal(size=(2, 500))
    a, b = 1e9 + noise[0], noise.sum(0)
    df = create_local_df(
        spark, [*zip(a.tolist(), b.tolist()), (1e18, None)], "a double, b double"
    )
    assert_rows(
        correlations(df, ["a", "b"]), [("b", "a", 500, float(np.corrcoef(a, b)[0, 1]))]
    )


def test_finds_duplicates_without_broadcast(skewed, monkeypatch):
    duplicate_window = Window.partitionBy("team", "value")
    expected_df = skewed.select(
        "key",
        F.min("key").over(duplicate_window).alias("first"),
        F.count("*").over(duplicate_window),
    )
    monkeypatch.setattr(profile, "MAX_BROADCAST_FINGERPRINTS", 0)
    assert_rows(
        profile.find_duplicate_rows(skewed, "key", ["team", "value"]),
        expected_df.where("key > first").collect(),
    )


def test_encodes_high_cardinality_column_with_join(spark):
    categories = [f"n{i:04d}" for i in range(3 * MAX_INLINE_CATEGORIES)]
    training_df = create_local_df(
        spark,
        [(category, category[-1]) for category in categories],
        "many string, few string",
    )
    df = create_local_df(
        spark,
        [(categories[-1], "3"), ("other", None), (None, "0")],
        "many string, few string",
    )
    encoded_df = (
        CategoryEncoder.learn(training_df, ["many", "few"])
        .encode(df)
        .select("many_code", "few_code")
    )
    assert_rows(encoded_df, [(len(categories) - 1, 3), (-1, -1), (-1, 0)])


def test_collect_at_most_raises_instead_of_truncating(skewed):
    with pytest.raises(ValueError, match="more than 10 things"):
        collect_at_most(skewed, 10, "things")


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 36_548, 1: 4_640}, {0: 7_310, 1: 928}),
        ({0: 7, 1: 4}, {0: 2, 1: 1}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_apportion_uses_largest_remainder_method(sizes, quotas):
    assert apportion(sizes, Fraction(1, 5)) == quotas


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 5), Fraction(1)])
def test_holdout_selects_lowest_hashes_per_stratum(spark, share):
    df = spark.range(300_007, numPartitions=5).selectExpr(
        "id", "if(id < 3, NULL, id < 33000) AS side"
    )
    quotas = apportion(dict(df.groupBy("side").count().collect()), share)
    hash_rank = F.row_number().over(
        Window.partitionBy("side").orderBy(sampling_hash("id", 9))
    )
    holdout_df = df.withColumn("place", hash_rank).where(
        stratified_holdout(df.repartition(3), "id", "side", share, seed=9)
    )
    expected = [(stratum, quota, quota) for stratum, quota in quotas.items() if quota]
    assert_rows(holdout_df.groupBy("side").agg(F.count("*"), F.max("place")), expected)


def test_repeated_samples_are_uniform_with_expected_overlap(spark):
    df = spark.range(100_030).selectExpr(
        "id", "if(id < 100000, 'large', 'small') AS pool"
    )
    sampled_rows = draw_repeated_samples(
        df, "id", "pool", draws=100, size=200
    ).collect()
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(Counter((row.pool, row.draw) for row in sampled_rows).values()) == {
        200: 100,
        30: 100,
    }
    large_stratum_ids = [row.id for row in sampled_rows if row.pool == "large"]
    assert np.mean(large_stratum_ids) == pytest.approx(50_000, abs=1_000)
    assert len(set(large_stratum_ids)) == pytest.approx(
        100_000 * (1 - 0.998**100), abs=200
    )


def test_repeated_sampling_handles_many_strata(spark):
    samples_df = draw_repeated_samples(
        spark.range(3_000).selectExpr("id", "id % 300 AS pool"),
        "id",
        "pool",
        draws=4,
        size=5,
    )
    assert Counter(
        Counter((row.pool, row.draw) for row in samples_df.collect()).values()
    ) == {5: 1_200}


@pytest.mark.parametrize("total", [7, 1_000, 10**12])
def test_zero_hit_probability_is_hypergeometric(spark, total):
    sizes = [size for size in (0, 1, 3, 5, 120, 200, 801) if size <= total]
    pairs = [
        (group_size, sample_size)
        for group_size in [*sizes, total]
        for sample_size in sizes[1:]
    ]
    expected = [
        math.comb(total - group_size, sample_size) / math.comb(total, sample_size)
        for group_size, sample_size in pairs
    ]
    df = create_local_df(
        spark, [*pairs, (total // 2, total - 1)], "members bigint, drawn bigint"
    )
    probabilities = [
        row[0]
        for row in df.select(
            zero_hit_probability(df.members, df.drawn, total)
        ).collect()
    ]
    assert probabilities == pytest.approx(
        [p * (p >= 1e-12) for p in expected] + [0], rel=1e-9, abs=0
    )
