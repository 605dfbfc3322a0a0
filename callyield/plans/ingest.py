"""Validation and ingestion of campaign export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.campaign import is_subscribed
from callyield.functions.times import truncate_to_date
from callyield.scratch import cached
from callyield.session import run_concurrently
from callyield.sources.exports import (
    FIELD_TYPES,
    LINE_KEY,
    STATUS_OK,
    is_blank,
    is_data_line,
    is_expected_header,
    parse_by_header,
    parse_lines,
    read_export_files,
)
from callyield.sources.incremental import AppendOnlyTable
from callyield.sources.outputs import OutputFolder
from callyield.sources.tables import FEATURE_SCHEMA, SCHEMAS, read_table

_LINE_METADATA_SCHEMA = "file_id bigint, line_no int, received_day date"


class LineLoader:
    """Routes each export line exactly once to either the typed ``loaded_calls`` table or ``quarantine``."""

    def __init__(self, folder: OutputFolder):
        self.spark = folder.spark
        self.loaded = AppendOnlyTable(
            folder,
            "loaded_calls",
            f"{_LINE_METADATA_SCHEMA}, {FEATURE_SCHEMA}, y string",
            LINE_KEY,
        )
        self.quarantine = AppendOnlyTable(
            folder,
            "quarantine",
            f"{_LINE_METADATA_SCHEMA}, status string, raw_line string",
            LINE_KEY,
        )

    def load(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Deduplicate the data lines, parse their fields by position and append those not already ingested."""
        self.store(parse_lines(lines.where(is_data_line()).distinct()), batch_id)

    def store(self, parsed_df: DataFrame, batch_id: int | None = None) -> None:
        """Append the parsed lines that are not already ingested. The input must be deduplicated."""
        metadata_cols = [*LINE_KEY, "received_day"]
        is_valid = F.col("status") == STATUS_OK
        parsed_df = parsed_df.withColumns(
            {
                "received_day": truncate_to_date("received_at"),
                "raw_line": F.when(~is_valid, F.col("raw_line")),
            }
        )
        with cached(parsed_df):
            run_concurrently(
                self.spark,
                lambda: self.loaded.append(
                    parsed_df.where(is_valid).select(*metadata_cols, *FIELD_TYPES),
                    batch_id,
                ),
                lambda: self.quarantine.append(
                    parsed_df.where(~is_valid).select(
                        *metadata_cols, "status", "raw_line"
                    ),
                    batch_id,
                ),
            )

    def statuses(self) -> DataFrame:
        """Return every ingested line with its ``status`` and, if the status is 'ok', its typed fields."""
        loaded_df = self.loaded.read().withColumn("status", F.lit(STATUS_OK))
        all_lines_df = loaded_df.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines_df.select(*LINE_KEY, "status", *FIELD_TYPES)


def ingest_contact_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered export lines into a typed table and quarantine the malformed ones.

    Returns every data line with its status. Idempotent: a rerun appends only lines not already ingested.
    """
    loader = LineLoader(OutputFolder(spark, output_dir))
    loader.load(read_table(spark, data_dir, "contact_lines"))
    return loader.statuses()


def load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of raw semicolon-delimited export files, mapping their columns by header name.

    Every line except blank lines and valid headers is loaded or quarantined. A modified file is ingested again.
    Loaded calls are also assigned ids and appended to the ``contacts`` table, so the output folder can serve as the
    ``data_dir`` of other jobs.
    """
    folder = OutputFolder(spark, output_dir)
    loader = LineLoader(folder)
    loader.store(parse_by_header(read_export_files(spark, data_dir)))
    contacts_table = AppendOnlyTable(
        folder, "contacts", SCHEMAS["contacts"], ["contact_id"]
    )
    for batch_id, path in sorted(loader.loaded.batches.versions.items()):
        if batch_id not in contacts_table.batches.versions:
            max_id = contacts_table.read().agg(F.max("contact_id")).first()[0] or 0
            contacts_table.insert(
                _calls_to_contacts(spark.read.parquet(path), max_id), batch_id
            )
    return loader.statuses()


def contact_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file before ingestion: validate its header and count duplicate, blank, valid and invalid lines."""
    line_counts_df = (
        read_table(spark, data_dir, "contact_lines")
        .groupBy(*LINE_KEY, "raw_line")
        .count()
    )
    is_valid = is_data_line() & (F.col("status") == STATUS_OK)
    return (
        parse_lines(line_counts_df)
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("delivered"),
            F.sum(F.col("count") - 1).alias("repeated"),
            F.bool_or((F.col("line_no") == 1) & is_expected_header()).alias(
                "header_ok"
            ),
            F.count_if((F.col("line_no") > 1) & is_blank()).alias("blank_lines"),
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(is_data_line() & ~is_valid).alias("bad_lines"),
            F.count_if(is_valid & is_subscribed()).alias("yes_lines"),
        )
    )


def _calls_to_contacts(calls: DataFrame, max_id: int) -> DataFrame:
    """Convert calls to contacts with new unique ids. Exports have no customer, manager or call time; these are null."""
    return calls.selectExpr(
        f"{max_id + 1} + monotonically_increasing_id() AS contact_id",
        "bigint(NULL) AS customer_id",
        "bigint(NULL) AS manager_id",
        "CAST(NULL AS timestamp_ntz) AS contact_ts",
        "CAST(received_day AS timestamp_ntz) AS loaded_at",
        *FIELD_TYPES,
    )
