"""Parsing of campaign export files: a header, then one call per line as 21 semicolon-delimited fields.

Spark's CSV reader silently repairs stray quotes and trims numbers. Ingestion must report exactly why a line is
quarantined, so lines are read as text and validated here.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callyield.features import FEATURE_TYPES, FEATURES, export_name
from callyield.functions.strict_json import PLAIN_DECIMAL, PLAIN_INTEGER
from callyield.operators.frames import with_pushdown_barrier
from callyield.operators.joins import lookup_join
from callyield.scratch import materialize

FIELD_TYPES = {**FEATURE_TYPES, "y": "string"}
HEADER = ";".join(map(export_name, FIELD_TYPES))

# Tokens that represent a null value in an export file.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

STATUS_OK = "ok"
LINE_KEY = ("file_id", "line_no")
MAX_BROADCAST_HEADERS = 200_000
MAX_BROADCAST_PIECES = 200_000
LINES_PER_TASK = 250_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERNS = {"int": PLAIN_INTEGER, "double": PLAIN_DECIMAL}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export files as numbered lines: (file_id, line_no, received_at, raw_line).

    ``file_id`` is a hash of the path, size and modification time, so an overwritten file gets a new id.
    Large files are read as parallel splits. Lines within a split are read in order, so they need no sort or
    shuffle: each line number is derived from its position in the split and the line counts of preceding splits.
    """
    since_epoch = F.col("_metadata.file_modification_time") - F.timestamp_seconds(
        F.lit(0)
    )
    split_key = F.struct(
        F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).alias("file_id"),
        F.col("_metadata.file_block_start").alias("start"),
        F.spark_partition_id().alias("task"),
    )
    # Checkpoint the lines, since a second scan might split the files differently.
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            split_key.alias("piece"),
            F.monotonically_increasing_id().alias("arrival"),
            (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
                "received_at"
            ),
            F.col("value").alias("raw_line"),
        )
    )
    split_sizes = lines.groupBy("piece").agg(
        F.count("*").alias("lines"), F.max("arrival").alias("last_arrival")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("piece.file_id").orderBy("piece")
    )
    offsets = materialize(
        split_sizes.select(
            "piece", (last_line_no - F.col("last_arrival")).alias("shift")
        )
    )
    with_offsets = lookup_join(lines, offsets, "piece", "arrival", MAX_BROADCAST_PIECES)
    return with_offsets.selectExpr(
        "piece.file_id", "int(arrival + shift) AS line_no", "received_at", "raw_line"
    )


def is_blank() -> Column:
    """Check whether ``raw_line`` is empty or contains only spaces."""
    return F.col("raw_line").rlike(r"\A *+\r?\z")


def is_data_line() -> Column:
    """Check whether the line is a data line: neither the header nor blank."""
    return (F.col("line_no") > 1) & ~is_blank()


def is_expected_header() -> Column:
    """Check whether ``raw_line`` lists the 21 field names in order, ignoring a byte order mark and quotes."""
    return F.regexp_replace("raw_line", r'\A\uFEFF|\r\z|"', "") == HEADER


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the 21 typed fields of ``raw_line``, which are null unless the status is 'ok'.

    An invalid line's status is its first validation error: 'bad_quotes', 'field_count' or 'bad_number'.
    """
    return _parse_fields(
        lines,
        [F.lit(index) for index in range(len(FIELD_TYPES))],
        F.lit(len(FIELD_TYPES)),
    )


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, but map fields by each file's header, so columns may appear in any order.

    A valid header lists every feature exactly once, by export name or column name; ``y`` and other columns are optional.
    Returns deduplicated lines, excluding blank lines and valid headers. If a file has no valid header, all its lines,
    including the first, get the status 'bad_header'.
    """
    header_lines = lines.where("line_no = 1").select("file_id", "raw_line").distinct()
    parsed_headers = with_pushdown_barrier(
        header_lines, _names=_fields(F.regexp_replace("raw_line", r"\A\uFEFF", ""))
    )

    def find_field_index(name: str) -> Column:
        matches = F.transform(
            "_names",
            lambda header_name, index: F.when(
                header_name.isin(name, export_name(name)), index
            ),
        )
        return F.when(F.size(F.array_compact(matches)) == 1, F.array_max(matches))

    layouts = with_pushdown_barrier(
        parsed_headers,
        _places=F.array(*map(find_field_index, FIELD_TYPES)),
        _width=F.size("_names"),
    )
    valid_layouts = layouts.where(
        F.forall(F.slice("_places", 1, len(FEATURES)), F.isnotnull)
    )
    headers = materialize(valid_layouts.select("file_id", "_places", "_width"))
    joined = lookup_join(
        _deduplicate_lines(lines).where(~is_blank()),
        headers,
        "file_id",
        "line_no",
        MAX_BROADCAST_HEADERS,
        "left",
    )
    field_indices = [F.col("_places")[index] for index in range(len(FIELD_TYPES))]
    return _parse_fields(
        joined.where("line_no > 1 OR _width IS NULL"), field_indices, F.col("_width")
    ).drop("_places", "_width")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Each task holds its partition in memory, so the partition count scales with the input."""
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(lines.count() / LINES_PER_TASK),
    )
    return lines.repartition(num_partitions, *lines.columns).distinct()


def _fields(line: Column) -> Column:
    """Split a line into an array of fields, or return null if its quoting is malformed."""
    content = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    raw_fields = F.regexp_extract_all(
        F.concat(content, F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )
    return F.when(
        content.rlike(_VALID_QUOTING_PATTERN), F.transform(raw_fields, _clean_field)
    )


def _parse_fields(
    lines: DataFrame, field_indices: list[Column], width: Column
) -> DataFrame:
    tokenized = with_pushdown_barrier(lines, _fields=_fields(F.col("raw_line")))
    raw_values = {
        name: F.get("_fields", index)
        for name, index in zip(FIELD_TYPES, field_indices, strict=True)
    }
    typed = tokenized.withColumns(
        {
            name: _cast_field(raw_values[name], dtype)
            for name, dtype in FIELD_TYPES.items()
        }
    )
    cast_failures = [
        F.isnotnull(raw_values[name]) & F.isnull(name)
        for name, dtype in FIELD_TYPES.items()
        if dtype != "string"
    ]
    status = (
        F.when(F.isnull(width), "bad_header")
        .when(F.isnull("_fields"), "bad_quotes")
        .when(F.size("_fields") != width, "field_count")
        .when(F.greatest(*cast_failures), "bad_number")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    return with_pushdown_barrier(typed, status=status).select(
        *lines.columns,
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in FIELD_TYPES),
    )


def _clean_field(field: Column) -> Column:
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin(null_tokens), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    number = text.try_cast(kind)
    return F.when(
        text.rlike(_NUMBER_PATTERNS[kind]) & ~number.isin(math.inf, -math.inf), number
    )
