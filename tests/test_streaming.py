"""Streaming jobs produce the same results regardless of micro-batch boundaries, restarts and batch replays."""

import os
import random
import shutil
from collections import Counter

import pytest

from callyield.jobs import get_all_jobs
from callyield.sources.incremental import AppendOnlyTable
from callyield.sources.outputs import OutputFolder, VersionedTable
from callyield.statements import load_statements
from callyield.streaming.runner import FILES_PER_BATCH_SETTING, INTERVAL_SETTING
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.odd_rows import odd_tables
from tests.support.tables import run_query, write_tables


def loaded_lines(folder):
    return [
        (row["file_id"], row["line_no"], row["received_at"].date(), *values)
        for row, status, values in plain.read_data_lines(folder)
        if status == "ok"
    ]


def responses(folder):
    requests = plain.read_valid_requests(folder, "/predict")
    return [
        (row["request_id"], row["received_at"], *plain.prediction(row))
        for row in requests
    ]


def hourly_counts(folder):
    counts = {}
    for row in plain.read_requests(folder, "/predict", "/explain"):
        status = (
            "accepted"
            if not row["errors"]
            else "invalid" if row["features"] else "malformed"
        )
        hour = row["received_at"].replace(minute=0, second=0, microsecond=0)
        counts.setdefault((hour, row["endpoint"]), Counter())[status] += 1
    return [
        (*key, n.total(), n["accepted"], n["malformed"], n["invalid"])
        for key, n in counts.items()
    ]


def make_reference_query(name):
    return lambda folder: run_query(folder, load_statements()[name]).to_pylist()


# Job name -> (streaming source tables, function that computes the expected rows).
STREAMS = {
    "stream_ingest_contact_files": (["contact_lines"], loaded_lines),
    "stream_score_requests": (["score_requests"], responses),
    "stream_request_quarantine": (["score_requests"], hourly_counts),
    "stream_explain_requests": (
        ["score_requests", "explain_replies"],
        plain.explanations,
    ),
    "stream_dashboard_kpis": (
        ["contacts"],
        make_reference_query("stream_dashboard_kpis"),
    ),
    "stream_daily_rates": (["contacts"], make_reference_query("stream_daily_rates")),
    "stream_model_monitor": (
        ["contacts", "model_scores"],
        make_reference_query("stream_model_monitor"),
    ),
    "stream_daily_call_list": (
        ["prospects"],
        make_reference_query("stream_daily_call_list"),
    ),
}


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name not in load_statements()]
)
def test_single_batch_matches_reference(spark, data_dir, name):
    assert_rows(get_all_jobs()[name](spark, data_dir), STREAMS[name][1](data_dir))


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_data_batch_replay_and_write_failure(
    spark, tmp_path, configure, monkeypatch, name
):
    configure(FILES_PER_BATCH_SETTING, "1")
    job, (tables, expected) = get_all_jobs()[name], STREAMS[name]
    input_dir = write_tables(tmp_path / "in", model_trees=odd_tables()["model_trees"])
    rows = {
        table: random.Random(2).sample(odd_tables()[table], len(odd_tables()[table]))
        for table in tables
    }

    def write_input_chunk(chunk_index, files=1):
        write_tables(
            input_dir, files, **{table: rows[table][chunk_index::3] for table in tables}
        )

    write_input_chunk(0, files=2)
    assert_rows(job(spark, input_dir, tmp_path / "first"), expected(input_dir))

    # Omit the last batch's commit log entry from the copy to simulate a crash between writing and committing it.
    def ignore_last_commit(folder, _):
        return ["1", ".1.crc"] if folder.endswith("commits") else []

    output_dir = shutil.copytree(
        tmp_path / "first", tmp_path / "second", ignore=ignore_last_commit
    )
    write_input_chunk(1)
    assert_rows(job(spark, input_dir, output_dir), expected(input_dir))

    def fail_after(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise InterruptedError("stopped for the test")

        return write_then_fail

    write_input_chunk(2)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patched.setattr(VersionedTable, "write", fail_after(VersionedTable.write))
        patched.setattr(OutputFolder, "publish", fail_after(OutputFolder.publish))
        job(spark, input_dir, output_dir)
    assert_rows(job(spark, input_dir, output_dir), expected(input_dir))
    assert not spark.streams.active


@pytest.mark.parametrize("name", STREAMS)
def test_handles_empty_source_directories(spark, tmp_path, empty_dir, name):
    tables, expected = STREAMS[name]
    input_dir = write_tables(
        write_tables(tmp_path, model_trees=[]), files=0, **dict.fromkeys(tables, [])
    )
    assert_rows(get_all_jobs()[name](spark, input_dir), expected(empty_dir))


def test_writes_late_contacts_to_separate_table(spark, odd_dir, tmp_path):
    get_all_jobs()["stream_daily_rates"](spark, odd_dir, tmp_path)
    late = run_query(
        odd_dir,
        "FROM contacts WHERE loaded_at > contact_ts + INTERVAL 24 HOURS AND job IS NOT NULL",
    )
    assert_rows(OutputFolder(spark, tmp_path).read("late_contacts"), late.to_pylist())


def test_quarantines_invalid_requests_with_errors(spark, odd_dir, tmp_path):
    get_all_jobs()["stream_score_requests"](spark, odd_dir, tmp_path)
    requests = plain.read_requests(odd_dir, "/predict")
    expected = [
        (row["request_id"], row["errors"], row["body"])
        for row in requests
        if row["errors"]
    ]
    rejected_df = OutputFolder(spark, tmp_path).read("rejected_requests")
    assert_rows(rejected_df.select("request_id", "errors", "body"), expected)


def test_reads_new_files_with_old_modification_times(spark, tmp_path):
    job = get_all_jobs()["stream_dashboard_kpis"]
    contacts = odd_tables()["contacts"]
    input_dir = write_tables(tmp_path / "in", contacts=contacts[:10])
    existing_files = set(tmp_path.glob("in/*/*"))
    job(spark, input_dir, tmp_path / "out")
    write_tables(input_dir, contacts=contacts[10:])
    for path in set(tmp_path.glob("in/*/*")) - existing_files:
        os.utime(path, (10**9, 10**9))
    assert job(spark, input_dir, tmp_path / "out").first().contacts == len(contacts)


def test_restart_fails_when_checkpoint_is_missing(spark, tiny_dir, tmp_path):
    job = get_all_jobs()["stream_daily_call_list"]
    job(spark, tiny_dir, tmp_path / "first")
    output_dir = shutil.copytree(
        tmp_path / "first",
        tmp_path / "second",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(ValueError, match="no record of progress"):
        job(spark, tiny_dir, output_dir)


def test_batch_and_streaming_loads_can_share_a_table(spark, tmp_path):
    for i, name in enumerate(
        [
            "stream_ingest_contact_files",
            "ingest_contact_files",
            "stream_ingest_contact_files",
        ]
    ):
        input_dir = write_tables(
            tmp_path / "in", contact_lines=odd_tables()["contact_lines"][i::3]
        )
        loaded_df = get_all_jobs()[name](spark, input_dir, tmp_path / "out")
    assert_rows(loaded_df, loaded_lines(input_dir))


def test_long_running_job_stops_when_any_query_fails(
    spark, odd_dir, configure, monkeypatch
):
    def fail(*_):
        raise InterruptedError("stopped for the test")

    configure(INTERVAL_SETTING, "1 second")
    monkeypatch.setattr(AppendOnlyTable, "insert", fail)
    with pytest.raises(Exception, match="stopped for the test"):
        get_all_jobs()["stream_daily_rates"](spark, odd_dir)
    assert not spark.streams.active
