"""Tests for physical query plans: scans, shuffles and Python UDF evaluation."""

import re

import pytest
from pyspark.sql import functions as F
from callyield.operators import encoding, profile
from callyield.operators.joins import salted_join
from callyield.plans import evaluation, reports, scoring, segments, serving
from tests.support.history import steps_run


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def steps(plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_reports_prune_columns_and_push_down_filters(spark, tiny_dir, plan_of):
    assert get_scanned_columns(
        plan_of(segments.segment_filter_cube(spark, tiny_dir))
    ) == [{"age", "job", "housing", "y"}]
    plan = plan_of(evaluation.confusion_matrices(spark, tiny_dir))
    assert {"contact_id", "y"} in get_scanned_columns(plan)
    assert "In(y, [no,yes])" in plan and "GreaterThanOrEqual(probability,0.0)" in plan


def test_crosstabs_use_one_scan_and_one_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(segments.outcome_crosstabs(spark, tiny_dir))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("job", "python_steps"),
    [
        (scoring.saved_model_agreement, 1),
        (scoring.severity_factors, 0),
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, tiny_dir, plan_of, job, python_steps):
    plan = plan_of(job(spark, tiny_dir))
    assert (steps(plan, r"\w*Exchange"), steps(plan, "ArrowEvalPython")) == (
        0,
        python_steps,
    )


@pytest.mark.parametrize(
    "job",
    [scoring.call_list, scoring.duration_response_curve, serving.explanation_prompts],
)
def test_scoring_udf_is_evaluated_once(spark, tiny_dir, plan_of, job):
    assert (
        len(re.findall(r"tree_(margin|probabilities)\(", plan_of(job(spark, tiny_dir))))
        == 1
    )


def test_request_body_is_parsed_once_by_vectorised_udf(spark, tiny_dir, plan_of):
    plan = plan_of(serving.parse_requests(spark, tiny_dir))
    assert plan.count("check_request(") == 1 and "BatchEvalPython" not in plan


def test_older_profiles_are_dropped_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(scoring.call_list(spark, tiny_dir))


def test_evaluation_shuffles_scores_once_to_aggregate_ties_and_once_to_rank(
    spark, sample_dir, as_if_large
):
    with steps_run(spark) as executed_steps:
        scorecard = evaluation.evaluate_saved_models(spark, sample_dir).first()
    assert (
        sum(
            step.shuffled > scorecard.tp + scorecard.fp + scorecard.fn + scorecard.tn
            for step in executed_steps
        )
        == 2
    )


def test_salted_join_distributes_hot_key(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 15000, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, spark.range(20_000).toDF("key"), "key", spread_by="id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 3_500


@pytest.fixture
def hot_rows(spark, as_if_large, configure):
    """Disable AQE skew joins and return a DataFrame with a hot key on a third of the rows and two rows per other key."""
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    return spark.range(30_000).selectExpr(
        "id", "string(if(id < 10000, 0, id DIV 2)) AS job"
    )


def assert_balanced_partitions(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 8


def test_encoding_join_distributes_hot_category(hot_rows, monkeypatch, plan_of):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", 0)
    encoded_df = encoding.CategoryEncoder.learn(hot_rows, ["job"]).encode(hot_rows)
    assert "SortMergeJoin" in plan_of(encoded_df)
    assert_balanced_partitions(
        encoded_df.where("(job_code = 0) = (id < 10000) AND job_code >= 0")
    )


def test_large_duplicate_group_is_distributed_across_partitions(hot_rows, monkeypatch):
    monkeypatch.setattr(profile, "MAX_BROADCAST_FINGERPRINTS", 0)
    assert_balanced_partitions(
        profile._find_duplicate_candidates(hot_rows, ["job"], "id")
    )


@pytest.mark.parametrize(
    ("job", "options", "most"),
    [(reports.eda_report, {}, 4)],
)
def test_multi_step_jobs_limit_contacts_scans(
    spark, sample_dir, tmp_path, configure, job, options, most
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    (tmp_path / "contacts.parquet").symlink_to(f"{sample_dir}/contacts.parquet")
    job(spark, str(tmp_path), **options)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_count = 0
    executions = status_store.executionsList().takeRight(100).iterator()
    while executions.hasNext():
        nodes = (
            status_store.planGraph(executions.next().executionId())
            .allNodes()
            .iterator()
        )
        while nodes.hasNext():
            scan_count += f"{tmp_path}/contacts.parquet" in nodes.next().desc()
    assert 0 < scan_count <= most
