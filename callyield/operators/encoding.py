"""Categorical encoding and feature standardization for linear models, fitted on training data."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.values import (
    fill_missing_category,
    finite_or_null_sql,
    number_sql,
)
from callyield.operators.frames import (
    model_inputs,
    present_numbers_sql,
    explode_records,
    create_local_df,
    split_columns_by_type,
)
from callyield.operators.joins import salt
from callyield.operators.ranking import with_row_number
from callyield.scratch import materialize

UNSEEN_CODE = -1
MAX_INLINE_CATEGORIES = 128
MAX_BROADCAST_BYTES = 32 << 20
_ENTRY_BYTES = 48

CODE_SCHEMA = "feature string, value string, code int"
SCALE_SCHEMA = (
    "position int, feature string, is_text boolean, mean double, deviation double"
)

# A feature's (mean, standard deviation). The mean is None if the feature has no training values.
Scale = tuple[float | None, float]


@dataclass(frozen=True)
class CategoryEncoder:
    """An ordinal encoder for string columns, backed by a (feature, value, code) lookup table.

    Codes for low-cardinality columns are also kept on the driver in ``inline``.
    """

    table: DataFrame
    columns: Sequence[str]
    inline: Mapping[str, Mapping[str, int]]

    @classmethod
    def learn(cls, rows: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Assign each column's categories zero-based codes in code point order. The table also has their ``count``."""
        return cls.from_summary(summarise_inputs(rows, columns), columns)

    @classmethod
    def from_summary(
        cls, summary: DataFrame, columns: Sequence[str]
    ) -> CategoryEncoder:
        """Fit the same encoder as ``learn`` from the output of ``summarise_inputs``."""
        counts_df = summary.where(F.col("feature").isin(*columns)).select(
            "feature", "value", "count"
        )
        ranked_df = with_row_number(counts_df, ["value"], ["feature"])
        return cls.from_table(
            ranked_df.selectExpr(
                "feature", "value", "int(position - 1) AS code", "count"
            ),
            columns,
        )

    @classmethod
    def from_table(cls, codes_df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Build an encoder from a lookup table. Each column's codes must be contiguous and start at 0."""
        inline_candidates = {name: {} for name in columns}
        for row in codes_df.where(
            F.col("feature").isin(*columns) & (F.col("code") <= MAX_INLINE_CATEGORIES)
        ).collect():
            inline_candidates[row.feature][row.value] = row.code
        return cls(codes_df, columns, _filter_inline_codes(inline_candidates))

    @classmethod
    def of_lists(
        cls, spark: SparkSession, lists: Mapping[str, Sequence[str | None]]
    ) -> CategoryEncoder:
        """Build an encoder from category lists, coding each category by the index of its first occurrence."""
        codes = {
            name: {
                value: code
                for code, value in reversed(list(enumerate(values)))
                if value is not None
            }
            for name, values in lists.items()
        }
        entries = [(name, *entry) for name in codes for entry in codes[name].items()]
        return cls(
            create_local_df(spark, entries, CODE_SCHEMA),
            list(lists),
            _filter_inline_codes(codes),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column, using -1 for unseen categories.

        Small lookups are inlined in the query plan, and larger ones are broadcast if they fit the size limit. The
        largest use a salted join, so that a very frequent value does not cause skew.
        """
        salted_df = rows.withColumn(
            "_salt", salt(*(f"`{name}`" for name in rows.columns))
        )
        joined_df, code_exprs = salted_df, {}
        for name in self.columns:
            if name in self.inline:
                code = F.from_json(
                    F.lit(json.dumps(self.inline[name])), "map<string, int>"
                )[fill_missing_category(name)]
            else:
                code, join_keys = f"{name}_code", ["_category"]
                lookup_df = self._entries(name).toDF("_category", code)
                estimated_bytes = (
                    lookup_df.agg(
                        F.sum(F.octet_length("_category") + _ENTRY_BYTES)
                    ).first()[0]
                    or 0
                )
                if estimated_bytes > MAX_BROADCAST_BYTES:
                    join_keys.append("_salt")
                    lookup_df = (
                        salted_df.select(fill_missing_category(name), "_salt")
                        .toDF(*join_keys)
                        .distinct()
                        .join(lookup_df, "_category")
                    )
                else:
                    lookup_df = F.broadcast(lookup_df)
                joined_df = (
                    joined_df.withColumn("_category", fill_missing_category(name))
                    .join(lookup_df, join_keys, "left")
                    .drop("_category")
                )
            code_exprs[f"{name}_code"] = F.coalesce(code, F.lit(UNSEEN_CODE))
        return joined_df.drop("_salt").withColumns(code_exprs)

    def _entries(self, name: str) -> DataFrame:
        return self.table.where(F.col("feature") == name).select("value", "code")


@dataclass(frozen=True)
class Standardizer:
    """Scales features by their training mean and population standard deviation, with category codes ordered first."""

    codebook: CategoryEncoder
    scales: Mapping[str, Scale]

    @classmethod
    def learn(cls, rows: DataFrame, features: Sequence[str]) -> Standardizer:
        """Fit on the training rows, ignoring missing numeric values. Constant features get standard deviation 1."""
        return cls.from_summary(
            summarise_inputs(rows, features), *split_columns_by_type(rows, features)
        )

    @classmethod
    def from_summary(
        cls, summary: DataFrame, text: Sequence[str], numeric_cols: Sequence[str]
    ) -> Standardizer:
        """Fit the same standardizer as ``learn`` from the output of ``summarise_inputs``."""
        encoder = CategoryEncoder.from_summary(summary, text)
        scales = _code_scales(encoder) | {
            row.feature: (
                (row.low, 1.0)
                if row.low == row.high
                else (row.mean, row.deviation or 1.0)
            )
            for row in summary.where("value IS NULL").collect()
        }
        return cls(
            encoder,
            {name: scales.get(name, (None, 1.0)) for name in (*text, *numeric_cols)},
        )

    @classmethod
    def from_tables(cls, codes: DataFrame, scales: DataFrame) -> Standardizer:
        """Restore a standardizer from its ``codebook.table`` and ``scale_table()`` DataFrames."""
        scale_rows = sorted(scales.collect())
        encoder = CategoryEncoder.from_table(
            codes, [row.feature for row in scale_rows if row.is_text]
        )
        return cls(
            encoder, {row.feature: (row.mean, row.deviation) for row in scale_rows}
        )

    def scale_table(self) -> DataFrame:
        """Return the means and standard deviations, with one row per feature."""
        scale_rows = [
            (position, name, name in self.codebook.columns, *scale)
            for position, (name, scale) in enumerate(self.scales.items(), 1)
        ]
        return create_local_df(
            self.codebook.table.sparkSession, scale_rows, SCALE_SCHEMA
        )

    def standardize(self, rows: DataFrame) -> DataFrame:
        """Add the standardized ``features`` array. Missing numeric values are mean-imputed, so they become 0."""
        encoded_df = self.codebook.encode(rows)
        columns = [
            f"{name}_code" if name in self.codebook.columns else name
            for name in self.scales
        ]
        scaled_exprs = [
            f"coalesce(({x} - {number_sql(mean)}) * {number_sql(1 / stddev)}, 0D)"
            for x, (mean, stddev) in zip(
                present_numbers_sql(encoded_df, columns).values(), self.scales.values()
            )
        ]
        return encoded_df.withColumn(
            "features", F.expr(f"array({', '.join(scaled_exprs)})")
        )


def summarise_inputs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and materialize the statistics needed for encoding and scaling in a single scan.

    A string ``feature`` has one row per ``value`` with its ``count``. A numeric feature has a single row with a null
    value and its ``low``, ``high``, ``mean`` and population standard ``deviation``.
    """
    text_cols, numeric_cols = split_columns_by_type(rows, columns)
    stack_args = [f"'{name}', `{name}`, double(NULL)" for name in text_cols]
    stack_args += [
        f"'{name}', string(NULL), double({finite_or_null_sql(name)})"
        for name in numeric_cols
    ]
    agg_fns = {"low": F.min, "high": F.max, "mean": F.avg, "deviation": F.stddev_pop}
    return materialize(
        rows.select(*model_inputs(rows, text_cols), *numeric_cols)
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, value, number)"
        )
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("count"),
            *(agg_fn("number").alias(name) for name, agg_fn in agg_fns.items()),
        )
    )


def balanced_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return ``rows`` per class of a 0/1 label, with two weightings that give both classes equal total weight.

    ``mean_one`` averages 1 over all rows; ``majority_one`` is 1 for the majority class.
    """
    sizes_df = rows.agg(
        F.array(*(F.count_if(F.col(label) == value) for value in (0, 1))).alias("sizes")
    )
    classes_df = sizes_df.select(
        "sizes",
        explode_records(
            {label: value, "rows": F.col("sizes")[value]} for value in (0, 1)
        ),
    )
    return classes_df.where("rows > 0").selectExpr(
        label,
        "rows",
        "(sizes[0] + sizes[1]) / (size(array_remove(sizes, 0)) * rows) AS mean_one",
        "array_max(sizes) / rows AS majority_one",
    )


def _code_scales(encoder: CategoryEncoder) -> dict[str, Scale]:
    """Compute each column's code mean and standard deviation from exact sums over its counts, avoiding another scan."""
    power_sums = [
        F.expr(f"sum(CAST(count AS decimal(18)){' * code' * power})")
        for power in range(3)
    ]
    scales = {}
    for name, *totals in encoder.table.groupBy("feature").agg(*power_sums).collect():
        count, total, sum_squares = map(int, totals)
        scales[name] = (
            total / count,
            math.sqrt(count * sum_squares - total**2) / count or 1.0,
        )
    return scales


def _filter_inline_codes(
    codes: Mapping[str, Mapping[str, int]],
) -> dict[str, Mapping[str, int]]:
    return {
        name: entries
        for name, entries in codes.items()
        if len(entries) <= MAX_INLINE_CATEGORIES
    }
