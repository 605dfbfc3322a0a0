"""Tests for ingesting export files."""

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callyield.plans.ingest import (
    contact_file_audit,
    ingest_contact_files,
    load_export_files,
)
from callyield.plans.segments import job_rate_ranking
from callyield.sources import exports
from callyield.sources.outputs import OutputFolder
from callyield.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.odd_rows import make_customer, make_export_line, odd_tables
from tests.support.plain import HEADER
from tests.support.tables import read_table_rows, write_tables


def statuses(input_dir):
    return [
        (row["file_id"], row["line_no"], status, *values)
        for row, status, values in plain.read_data_lines(input_dir)
        if status != "blank"
    ]


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_parses_status_and_values_for_each_line(spark, data_dir):
    assert_rows(ingest_contact_files(spark, data_dir), statuses(data_dir))


def test_quarantines_invalid_lines_unchanged(spark, odd_dir, tmp_path):
    ingest_contact_files(spark, odd_dir, tmp_path)
    expected = [
        (row["file_id"], row["line_no"], status, row["raw_line"])
        for row, status, _ in plain.read_data_lines(odd_dir)
        if status not in ("ok", "blank")
    ]
    assert {status for _, _, status, _ in expected} == {
        "bad_quotes",
        "field_count",
        "bad_number",
    }
    assert_rows(
        OutputFolder(spark, tmp_path).read("quarantine").drop("received_day"), expected
    )


def test_rerun_appends_only_new_lines(spark, tmp_path):
    lines = odd_tables()["contact_lines"]
    for batch in (lines[:400], lines[300:], []):
        input_dir = write_tables(tmp_path / "in", contact_lines=batch)
        assert_rows(
            ingest_contact_files(spark, input_dir, tmp_path / "out"),
            statuses(input_dir),
        )


def test_audit_counts_lines_per_file(spark, data_dir):
    raw_rows = read_table_rows(data_dir, "contact_lines")
    parsed_lines = plain.read_data_lines(data_dir)
    expected = []
    for file_id in {row["file_id"] for row in raw_rows}:
        file_rows = [row for row in raw_rows if row["file_id"] == file_id]
        lines_by_number = {row["line_no"]: row["raw_line"] for row in file_rows}
        header = (
            lines_by_number.get(1, "")
            .removeprefix("\ufeff")
            .removesuffix("\r")
            .replace('"', "")
        )
        file_results = [
            (status, values[-1])
            for row, status, values in parsed_lines
            if row["file_id"] == file_id
        ]
        status_counts = Counter(
            status if status in ("ok", "blank") else "bad" for status, _ in file_results
        )
        counts = (
            status_counts["blank"],
            status_counts["ok"],
            status_counts["bad"],
            file_results.count(("ok", "yes")),
        )
        expected.append(
            (
                file_id,
                len(file_rows),
                len(file_rows) - len(lines_by_number),
                header == HEADER,
                *counts,
            )
        )
    assert_rows(contact_file_audit(spark, data_dir), expected)


def test_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    (tmp_path / "in").mkdir()
    # Synthetic call records, a blank line and a deliberately malformed line.
    text = "\r\n".join(
        [
            HEADER,
            *(
                make_export_line(make_customer(duration=line_no))
                for line_no in range(2, 200)
            ),
            "",
            "cut;off",
        ]
    )
    (tmp_path / "in" / "plain.csv").write_bytes(text.encode())
    (tmp_path / "in" / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    for _ in range(2):
        loaded_df = load_export_files(spark, str(tmp_path / "in"), tmp_path / "out")
        expected = [(line_no, "ok", line_no) for line_no in range(2, 200)] + [
            (201, "field_count", None)
        ]
        assert_rows(loaded_df.select("line_no", "status", "duration"), expected * 2)


@pytest.mark.parametrize("broadcast_pieces", [0, 1_000])
def test_numbers_lines_within_input_partitions(
    spark, tmp_path, configure, as_if_large, monkeypatch, broadcast_pieces
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    configure("spark.sql.files.openCostInBytes", "0")
    monkeypatch.setattr(
        exports, "MAX_BROADCAST_PIECES", broadcast_pieces, raising=False
    )
    # The long line spans splits in which no line starts, and the small files are packed into one task.
    files = {
        "long": [f"{i:09}" for i in range(2_000)],
        "gap": ["a", "b" * 3_500, "", "a"],
        "empty": [],
    }
    files |= {name: [name, name] for name in "xyz"}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    lines_df = exports.read_export_files(spark, str(tmp_path))
    assert_rows(
        lines_df.select("line_no", "raw_line"),
        [row for lines in files.values() for row in enumerate(lines, 1)],
    )
    if broadcast_pieces:
        assert get_max_partition_size(lines_df) <= 101


def test_partition_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "LINES_PER_TASK", 100, raising=False)
    # Every data line holds the same synthetic call record, and every line is delivered twice.
    lines_df = spark.range(4_000).selectExpr(
        "1L AS file_id", "int(id % 2000 + 1) AS line_no"
    )
    raw_line = F.when(F.col("line_no") == 1, HEADER).otherwise(
        make_export_line(make_customer())
    )
    parsed_df = exports.parse_by_header(
        OutputFolder(spark, tmp_path).publish(
            "lines", lines_df.withColumn("raw_line", raw_line)
        )
    )
    assert_rows(
        parsed_df.select("line_no", "status"),
        [(line_no, "ok") for line_no in range(2, 2_001)],
    )
    assert get_max_partition_size(parsed_df) <= 100


def test_loaded_files_populate_contacts_for_downstream_jobs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    contacts = []
    for month, outcomes in {"may": ["no", "no", "yes"], "jun": ["no"]}.items():
        (tmp_path / "in" / f"{month}.csv").write_text(
            "\n".join(
                [HEADER, *(make_export_line(make_customer(), y) for y in outcomes)]
            )
        )
        load_export_files(spark, str(tmp_path / "in"), tmp_path / "out")
        previous_contacts, contacts = (
            contacts,
            read_table(spark, tmp_path / "out", "contacts").collect(),
        )
        assert set(previous_contacts) < set(contacts) and len(
            {row.contact_id for row in contacts}
        ) == len(contacts)
    assert_rows(
        job_rate_ranking(spark, tmp_path / "out"), [("admin.", 4, 1, 25.0, 1, 100.0)]
    )


def test_overwritten_file_is_ingested_as_new_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for durations in ([1, 2, 3], [4, 5, 6, 7]):
        (tmp_path / "in/daily.csv").write_text(
            "\n".join(
                [
                    HEADER,
                    *(make_export_line(make_customer(duration=d)) for d in durations),
                ]
            )
        )
        loaded_df = load_export_files(spark, str(tmp_path / "in"), tmp_path / "out")
    assert sorted(row.duration for row in loaded_df.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_maps_columns_by_header_and_quarantines_headerless_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    swapped_header = HEADER.replace("duration", "age").replace("age", "duration", 1)
    (tmp_path / "in/swapped.csv").write_text(
        f"{swapped_header}\n{make_export_line(make_customer(age=700, duration=41))}"
    )
    (tmp_path / "in/headless.csv").write_text(
        f"{make_export_line(make_customer())}\n{make_export_line(make_customer())}"
    )
    loaded_df = load_export_files(spark, str(tmp_path / "in"), tmp_path / "out")
    expected = [
        (2, "ok", 41, 700),
        (1, "bad_header", None, None),
        (2, "bad_header", None, None),
    ]
    assert_rows(loaded_df.select("line_no", "status", "age", "duration"), expected)
