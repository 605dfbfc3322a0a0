"""Tests for job outputs: table overwrites, upserts, file exports and scratch directories."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callyield.features import FEATURES, CATEGORICAL_FEATURES, export_name
from callyield.plans import evaluation, reports, scoring
from callyield.scratch import CHECKPOINT_SETTING, get_scratch_dir
from callyield.sources import incremental
from callyield.sources.incremental import AppendOnlyTable, KeyedTable
from callyield.sources.outputs import OutputFolder
from callyield.sources.tables import SCHEMAS
from callyield.statements import load_statements
from tests.support.compare import assert_rows, assert_table
from tests.support.odd_rows import odd_tables
from tests.support.tables import run_query, write_tables


def test_failed_write_preserves_previous_table(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped for the test"):
        output.publish(
            "numbers",
            spark.range(9).where("id < 8 OR raise_error('stopped for the test')"),
        )
    assert output.read("numbers").count() == 3
    output.publish("numbers", spark.range(5))
    assert (
        output.read("numbers").count() == len(pq.read_table(tmp_path / "numbers")) == 5
    )
    assert [
        len(pq.read_table(path)) for path in tmp_path.glob("_earlier/numbers/*")
    ] == [3]


def test_publish_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers/notes.txt").write_text("mine")
    with pytest.raises(OSError, match="cannot rename"):
        OutputFolder(spark, tmp_path).publish("numbers", spark.range(3))
    assert [path.name for path in (tmp_path / "numbers").iterdir()] == ["notes.txt"]


def test_late_arriving_key_lookup_skips_unrelated_files(spark, tmp_path):
    for batch in range(100):
        batch_dir = tmp_path / f"seen/batch{batch:08d}-0"
        batch_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"id": [10_000 * batch, 10_000 * batch + 1]}),
            batch_dir / "part.parquet",
        )
        (batch_dir / "_SUCCESS").touch()
    batch = spark.sql("SELECT explode(array(30001L, 30002L, 990000L, 1000000L)) AS id")
    for existing_count in (2, 4):
        table = AppendOnlyTable(
            OutputFolder(spark, tmp_path), "seen", "id bigint", ["id"]
        )
        assert (
            table.matching(batch).count() == existing_count
            and len(table.matching(batch).inputFiles()) <= existing_count
        )
        assert table.matching(batch, before=99).count() == 1
        assert table.append(batch).count() == 4 - existing_count
    assert len(table.index.changes.versions) == 1


def test_keyed_table_preserves_data_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table = KeyedTable(
            OutputFolder(spark, tmp_path), "totals", "id bigint, seen bigint", ["id"]
        )
        table.add(spark.range(batch_id + 1).withColumn("seen", F.lit(1)), batch_id)
    assert_rows(table.read(), [(key, 5 - key) for key in range(5)])
    assert sorted(table.snapshots.versions) == [1, 3]


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in OutputFolder(spark).location


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_scratch_dir(cluster_session)


def test_eda_report_overwrites_previous_output(spark, tiny_dir, odd_dir, tmp_path):
    for input_dir in (tiny_dir, odd_dir):
        reports.eda_report(spark, input_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    for name in (
        "numeric_summary",
        "age_histogram",
        "duration_histogram",
        "correlation_pairs",
        "outcome_crosstabs",
    ):
        assert_table(output.read(name), run_query(odd_dir, load_statements()[name]))
    outcomes = run_query(
        odd_dir, f"FROM ({load_statements()['value_counts']}) WHERE column_name = 'y'"
    )
    assert_rows(output.read("target_distribution"), outcomes.to_pylist())


def test_dashboard_writes_panel_tables_and_input_options(spark, odd_dir, tmp_path):
    panels_df = reports.dashboard_tables(spark, odd_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    for name in ("kpi", "job", "age_group", "month", "target"):
        assert_rows(
            output.read(f"panel_{name}"),
            panels_df.where(F.col("panel") == name).collect(),
        )
    domains = run_query(odd_dir, load_statements()["category_domains"]).to_pylist()
    options = [
        (row["feature"], *option)
        for row in domains
        for option in enumerate(row["options"], 1)
    ]
    assert_rows(output.read("input_options"), options)


def test_evaluation_tables_are_consistent(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, tmp_path)
    for row in evaluation.evaluate_saved_models(spark, odd_dir, tmp_path).collect():
        model_filter = F.col("model_name") == row.model_name
        points = sorted(output.read("roc_curves").where(model_filter).collect())
        auc = sum(
            (b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(points, points[1:])
        )
        assert round(auc, 4) == row.roc_auc
        cells = sorted(output.read("confusion_matrices").where(model_filter).collect())
        assert [cell.cases for cell in cells] == [row.tn, row.fp, row.fn, row.tp]
        assert (
            round(
                output.read("classification_report")
                .where(model_filter)
                .where("row_name = 'Yes'")
                .first()
                .f1,
                4,
            )
            == row.f1
        )
    assert output.read("feature_importance").count() == 15


def test_exported_predictions_round_trip_through_stdlib_csv_reader(
    spark, odd_dir, tmp_path
):
    predictions_df = scoring.predict_customers(spark, odd_dir, tmp_path)
    columns, exported_rows = [
        "customer_ref",
        "prediction",
        "probability",
        *CATEGORICAL_FEATURES,
    ], []
    for path in Path(tmp_path, "predictions_csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == [
                *columns[:3],
                "confidence",
                *map(export_name, FEATURES),
            ]
            exported_rows += [
                row | {"probability": float(row["probability"])} for row in reader
            ]
    assert_rows(
        predictions_df.select(*columns),
        [[row[export_name(name)] for name in columns] for row in exported_rows],
    )
    counts_df = OutputFolder(spark, tmp_path).read("prediction_counts")
    assert_rows(counts_df, predictions_df.groupBy("prediction").count().collect())


def test_writes_scores_for_every_customer_and_scenario(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "SCENARIOS_PER_SCAN", 2)
    assert_table(
        scoring.what_if_scenarios(spark, odd_dir, tmp_path),
        run_query(odd_dir, load_statements()["what_if_scenarios"]),
    )
    scores_df = OutputFolder(spark, tmp_path).read("scenario_scores")
    assert scores_df.count() == len(odd_tables()["prospects"]) * len(
        odd_tables()["scenarios"]
    )
    assert scores_df.where("scenario_id = 3 AND before <> after").isEmpty()


def test_upsert_handles_out_of_order_batches_interruptions_and_replays(
    spark, odd_dir, tmp_path, monkeypatch
):
    prospects = odd_tables()["prospects"]
    output_dir = tmp_path / "out"
    original_merge = KeyedTable.merge
    input_dirs = [
        write_tables(tmp_path / str(i), prospects=prospects[i::2]) for i in range(2)
    ]

    def fail_after_first_merge(table, df):
        if table.has_merged(0):
            raise InterruptedError
        original_merge(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_after_first_merge)
        scoring.upsert_customer_scores(spark, input_dirs[1], output_dir, odd_dir)
    paths_per_run = []
    for input_dir in (input_dirs[0], input_dirs[1], input_dirs[0], input_dirs[1]):
        scores_df = scoring.upsert_customer_scores(
            spark, input_dir, output_dir, odd_dir
        )
        paths_per_run.append(set(output_dir.rglob("*")))

    assert paths_per_run[0] < paths_per_run[1] == paths_per_run[2] == paths_per_run[3]
    assert_table(
        scores_df, run_query(odd_dir, load_statements()["upsert_customer_scores"])
    )
    null_customer_table = AppendOnlyTable(
        OutputFolder(spark, output_dir),
        "profiles_without_customer",
        SCHEMAS["prospects"],
        [],
    )
    assert_table(
        null_customer_table.read(),
        run_query(odd_dir, "FROM prospects WHERE customer_id IS NULL"),
    )
