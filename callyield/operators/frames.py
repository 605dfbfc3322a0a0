"""Utilities for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callyield.functions.values import fill_missing_category, finite_or_null_sql


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of constants or model parameters as a local relation, so the optimizer knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model. Raise ``ValueError`` above ``limit`` rows instead of truncating."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def content_digest(rows: DataFrame) -> str:
    """Compute a content hash that is independent of row order and storage layout. Triggers one scan."""
    hash_inputs = [
        expr for name in rows.columns for expr in (F.isnull(name), F.col(name))
    ]
    count, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28)"))
    ).first()
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference. It does
    not do so through a generator, and this one yields exactly one row per input row.
    """
    columns_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline_outer(F.array(columns_struct)))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that explodes each input row into one row per record. Values are columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def melt(
    rows: DataFrame, columns: Sequence[str], var_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, with their names in ``var_name`` and values in ``value``, retaining the ``keep`` columns.

    Grouping the result aggregates all columns in a single scan and a single shuffle of partial counts.
    """
    return rows.unpivot(list(keep), list(columns), var_name, "value")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def reindex(
    rows: DataFrame, key: str, values: Sequence[str], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exactly one row for each listed value of a unique key, with its 1-based ``position`` in the list.

    Missing keys get nulls, or 0 in ``zero_fill_cols``. At most ``len(values)`` rows are broadcast.
    """
    index_df = create_local_df(
        rows.sparkSession, enumerate(values, 1), f"position int, {key} string"
    )
    reindexed = index_df.join(
        F.broadcast(rows.where(F.col(key).isin(*values))), key, "left"
    )
    return reindexed.fillna(0, list(zero_fill_cols)) if zero_fill_cols else reindexed


def fill_missing_bins(
    rows: DataFrame,
    group_by: Sequence[str],
    num_bins: int,
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Give each group a row for every ``bin`` from 0 to ``num_bins - 1``, filling gaps as in ``reindex``.

    The input must have at most one row per group and bin.
    """
    value_cols = [name for name in rows.columns if name not in (*group_by, "bin")]
    by_bin = F.map_from_entries(
        F.collect_list(F.struct(F.col("bin").cast("int"), F.struct(*value_cols)))
    )
    return (
        rows.groupBy(*group_by)
        .agg(by_bin.alias("_by_bin"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            *group_by,
            "bin",
            *(
                F.try_element_at("_by_bin", "bin")[name].alias(name)
                for name in value_cols
            ),
        )
        .fillna(0, list(zero_fill_cols))
    )


def split_columns_by_type(
    rows: DataFrame, columns: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Split the given column names into string and non-string columns."""
    dtypes = dict(rows.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    return string_cols, [name for name in columns if name not in string_cols]


def model_inputs(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the feature columns used by every model: null strings become a category, NaN and infinity become null."""
    require_columns(rows, features)
    string_cols, numeric_cols = split_columns_by_type(rows, features)
    numeric_sql = present_numbers_sql(rows, numeric_cols)
    return [
        (
            fill_missing_category(name)
            if name in string_cols
            else F.expr(numeric_sql[name])
        ).alias(name)
        for name in features
    ]


def present_numbers_sql(rows: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Map each numeric column to SQL that replaces NaN and infinity with null. Only floats and doubles are checked."""
    dtypes = dict(rows.dtypes)
    return {
        name: (
            finite_or_null_sql(name)
            if dtypes[name] in ("float", "double")
            else f"`{name}`"
        )
        for name in columns
    }


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Check that the required feature columns exist, raising a ``ValueError`` that lists all missing ones."""
    missing_cols = [name for name in columns if name not in rows.columns]
    if missing_cols:
        raise ValueError(
            f"the input lacks features that the model needs: {', '.join(missing_cols)}"
        )
