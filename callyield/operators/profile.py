"""Data profiling: missing values, distinct values, duplicate rows and domain violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.values import finite_or_null, finite_or_null_sql, percent
from callyield.operators.frames import (
    melt,
    reindex,
    union_by_name,
    split_columns_by_type,
)
from callyield.operators.joins import lookup_join, salted_join
from callyield.operators.slices import RangeSlices
from callyield.scratch import materialize

MAX_BROADCAST_FINGERPRINTS = 2_000_000


def profile_columns(
    rows: DataFrame, columns: Sequence[str], placeholder: str
) -> DataFrame:
    """Return each column's data type and its counts of rows, missing values, placeholders and distinct values."""
    string_cols, numeric_cols = split_columns_by_type(rows, columns)
    normalised = rows.select(
        *string_cols,
        *(finite_or_null(name).cast("double").alias(name) for name in numeric_cols),
    )
    counts = {
        "total_rows": F.sum("count"),
        "missing": F.sum(F.when(F.isnull("value"), F.col("count"))),
        "placeholders": F.sum(
            F.when(F.col("value").cast("string") == placeholder, F.col("count"))
        ),
        "distinct_values": F.count("value"),
    }
    profile = union_by_name(
        melt(normalised, same_type_cols, "column_name")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(*(count.alias(name) for name, count in counts.items()))
        for same_type_cols in (string_cols, numeric_cols)
        if same_type_cols
    )
    data_type = F.element_at(
        F.lit([dtype for _, dtype in rows.select(*columns).dtypes]), F.col("position")
    )
    reindexed = reindex(profile, "column_name", columns, list(counts))
    return reindexed.select(
        "column_name", "position", data_type.alias("data_type"), *counts
    )


def count_cells(rows: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Count the values of every ``feature`` by ``group_col`` in a single scan.

    String values go in ``text`` and numeric values in ``number``; both are null for a missing value.
    """
    string_cols, numeric_cols = split_columns_by_type(rows, columns)
    stack_args = [f"'{name}', `{name}`, double(NULL)" for name in string_cols]
    stack_args += [
        f"'{name}', string(NULL), double({finite_or_null_sql(name)})"
        for name in numeric_cols
    ]
    unpivoted = rows.selectExpr(
        group_col,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, text, number)",
    )
    return unpivoted.groupBy(group_col, "feature", "text", "number").count()


def count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null values with ``count``, ``share_pct`` and ``position`` by descending count."""
    return rank_value_counts(
        melt(rows, columns, "column_name")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )


def rank_value_counts(counts: DataFrame) -> DataFrame:
    """Add ``share_pct`` and ``position``, as in ``count_values``, to rows of (column_name, value, count)."""
    ranked = RangeSlices.of(counts, [F.desc("count"), "value"], ["column_name"])
    return ranked.with_running_sums(position=F.lit(1), seen="count").rows.select(
        *counts.columns,
        percent("count", "seen_total").alias("share_pct"),
        F.col("position").cast("int"),
    )


def distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of the string columns as (feature, value) rows."""
    return melt(rows, columns, "feature").dropna().distinct()


def collect_options(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate distinct (feature, value) rows into a sorted ``options`` array for each of the columns.

    Each array must fit in one row, so use this only for low-cardinality columns.
    """
    options = values.groupBy("feature").agg(
        F.sort_array(F.collect_list("value")).alias("options")
    )
    return reindex(options, "feature", columns).select(
        "feature", F.coalesce("options", F.array()).alias("options")
    )


def find_duplicate_rows(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Find rows that duplicate a row with a lower key on all ``columns``, adding ``first_key`` and ``group_size``.

    To avoid skew from large duplicate groups, they are partially aggregated and joined back with a salted join.
    """
    candidates = materialize(_find_duplicate_candidates(rows, columns, key))
    groups = candidates.groupBy("_content").agg(
        F.min(key).alias("first_key"), F.count("*").alias("group_size")
    )
    joined = salted_join(candidates, groups, "_content", spread_by=key)
    return joined.where(F.col(key) != F.col("first_key")).drop("_content")


def count_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``repeats``: the total row count minus the distinct row count."""
    groups = rows.groupBy(*_normalise_missing_values(rows, columns)).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeats"))


def check_ranges(
    rows: DataFrame, key: str, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count ``checked`` rows, ``missing`` values and range ``violations`` per numeric ``feature``.

    ``first_key`` is the lowest key among the violating rows.
    """
    out_of_range = rows.select(
        key,
        *(
            (~finite_or_null(name).between(*bounds)).alias(name)
            for name, bounds in ranges.items()
        ),
    )
    return _summarise_violations(
        _count_feature_values(out_of_range, key, list(ranges)), F.col("value")
    )


def check_allowed_values(
    rows: DataFrame, key: str, columns: Sequence[str], allowed: DataFrame
) -> DataFrame:
    """Validate string columns against distinct ``allowed`` (feature, value) rows. See ``check_ranges`` for the output."""
    return _summarise_violations(
        _flag_known_values(rows, key, columns, allowed),
        F.isnotnull("value") & F.isnull("_known"),
    )


def find_unknown_values(
    rows: DataFrame, key: str, columns: Sequence[str], known: DataFrame
) -> DataFrame:
    """Return each (feature, value) pair that is not in ``known``, with its ``count`` and ``first_key``."""
    return (
        _flag_known_values(rows, key, columns, known)
        .where(F.isnull("_known"))
        .drop("_known")
    )


def _normalise_missing_values(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the columns with numeric NaN and infinity replaced by null."""
    string_cols, _ = split_columns_by_type(rows, columns)
    return [
        F.col(name) if name in string_cols else finite_or_null(name).alias(name)
        for name in columns
    ]


def _find_duplicate_candidates(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the key and ``_content`` of rows that share a hash, so only those need a full comparison."""
    content_cols = _normalise_missing_values(rows, columns)
    hashed = rows.select(
        key,
        F.struct(*content_cols).alias("_content"),
        F.xxhash64(*content_cols).alias("_fingerprint"),
    )
    duplicate_hashes = materialize(
        hashed.groupBy("_fingerprint").count().where("count > 1").drop("count")
    )
    return lookup_join(
        hashed,
        duplicate_hashes,
        "_fingerprint",
        key,
        MAX_BROADCAST_FINGERPRINTS,
        "left_semi",
    ).drop("_fingerprint")


def _count_feature_values(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    unpivoted = melt(rows, columns, "feature", keep=[key])
    return unpivoted.groupBy("feature", "value").agg(
        F.count("*").alias("count"), F.min(key).alias("first_key")
    )


def _flag_known_values(
    rows: DataFrame, key: str, columns: Sequence[str], known: DataFrame
) -> DataFrame:
    return _count_feature_values(rows, key, columns).join(
        known.withColumn("_known", F.lit(True)), ["feature", "value"], "left"
    )


def _summarise_violations(value_counts: DataFrame, is_violation: Column) -> DataFrame:
    return value_counts.groupBy("feature").agg(
        F.sum("count").alias("checked"),
        F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias("missing"),
        F.sum(F.when(is_violation, F.col("count")).otherwise(0)).alias("violations"),
        F.min(F.when(is_violation, F.col("first_key"))).alias("first_key"),
    )
