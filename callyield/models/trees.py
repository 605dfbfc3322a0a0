"""The main model: an additive ensemble of symmetric trees, stored as a table with one row per tree.

Scoring uses an Arrow UDF. As a single Catalyst expression, a hundred trees are too large for the JVM to compile
and score several times slower. The model is serialized in the task closure, so no join or shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callyield.functions.decisions import THRESHOLD, sigmoid
from callyield.functions.measures import CONFUSION_COLUMNS, case_count, metric_columns
from callyield.functions.values import is_present
from callyield.models.shapley import leaf_contributions
from callyield.models.tree_batches import (
    Batch,
    Split,
    Tree,
    count_leaves,
    score_and_count,
    sum_stages,
)
from callyield.operators.frames import collect_at_most, model_inputs, create_local_df
from callyield.scratch import materialize
from callyield.sources.tables import SCHEMAS

MAX_TREES = 20_000
MAX_DEPTH = 8

_STAGE_SCHEMA = (
    "trees int, tree_id bigint, loss double, tp bigint, fp bigint, fn bigint, tn bigint"
)


@dataclass(frozen=True)
class TreeModel:
    """Trees in boosting order and their ordered feature list. Splits on unlisted features are always false.

    A prediction is positive when its probability is at least ``threshold``.
    """

    trees: Sequence[Tree]
    features: Sequence[str]
    threshold: float = THRESHOLD

    def __post_init__(self):
        if not 0 <= self.threshold <= 1:
            raise ValueError("the threshold must be from 0 to 1")

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, features: Sequence[str], threshold: float = THRESHOLD
    ) -> Self:
        """Load a model from its ``model_trees`` table."""
        rows = sorted(
            collect_at_most(trees_df, MAX_TREES, "trees"), key=lambda row: row.tree_id
        )
        return cls([_read_tree(row) for row in rows], features, threshold)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per tree."""
        rows = [
            (tree_id, [split._asdict() for split in splits], leaves.tolist())
            for tree_id, splits, leaves in self.trees
        ]
        return create_local_df(spark, rows, SCHEMAS["model_trees"])

    @property
    def used_features(self) -> list[str]:
        """The features referenced by at least one split. Only these columns are read."""
        split_features = {split.feature for tree in self.trees for split in tree.splits}
        return [name for name in self.features if name in split_features]

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a non-null predicted probability column. Also supports streaming DataFrames."""
        trees = self.trees
        used_features = self.used_features

        @F.arrow_udf("double")
        def tree_margin(anchor: pa.Array, *columns: pa.Array) -> pa.Array:
            return pa.array(
                Batch(dict(zip(used_features, columns)), len(anchor)).margins(trees)
            )

        return df.withColumn(output_col, sigmoid(tree_margin(*self._arguments(df))))

    def score_variants(
        self, df: DataFrame, variants: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Add a ``probabilities`` array with one entry per variant, where a variant is a set of feature overrides.

        Each row is sent to Python once, and splits on features that are not overridden are evaluated once.
        """
        trees = self.trees
        used_features = self.used_features

        @F.arrow_udf("array<double>")
        def tree_probabilities(anchor: pa.Array, *columns: pa.Array) -> pa.Array:
            batch = Batch(dict(zip(used_features, columns)), len(anchor))
            margins = np.column_stack(
                [batch.margins(trees, variant) for variant in variants]
            ).ravel()
            with np.errstate(over="ignore"):
                probabilities = 1 / (1 + np.exp(-margins))
            return pa.ListArray.from_arrays(
                np.arange(0, len(margins) + 1, len(variants)), probabilities
            )

        return df.withColumn("probabilities", tree_probabilities(*self._arguments(df)))

    def score_and_count(
        self, df: DataFrame, keep_cols: Sequence[str], output_col: str
    ) -> tuple[DataFrame, list[np.ndarray]]:
        """Return ``keep_cols`` with each row's probability, plus the ``leaf_counts``, from one materialized pass."""
        passthrough = F.struct(*keep_cols).alias("_kept")
        schema = f"_kept {df.select(passthrough).dtypes[0][1]}, margin double, counts array<bigint>"
        inputs_df = df.select(passthrough, *model_inputs(df, self.used_features))
        materialized_df = materialize(
            inputs_df.mapInArrow(partial(score_and_count, trees=self.trees), schema)
        )
        scored_df = materialized_df.where("counts IS NULL").select(
            "_kept.*", sigmoid("margin").alias(output_col)
        )
        return scored_df, self._summed(
            materialized_df.select(F.posexplode("counts").alias("slot", "rows"))
        )

    def explain(self, df: DataFrame, leaf_counts: Sequence[np.ndarray]) -> DataFrame:
        """Add the log-odds ``score``, its background mean ``baseline`` and per-feature ``contributions``.

        Contributions are exact interventional Shapley values against the background data summarised by ``leaf_counts``.
        They depend only on the leaf a row reaches in each tree, so they are precomputed per leaf and then looked up.
        """
        trees = self.trees
        used_features = self.used_features
        feature_index = {name: i for i, name in enumerate(self.features)}
        leaf_weights = [counts / max(counts.sum(), 1) for counts in leaf_counts]
        shap_tables = [
            leaf_contributions(tree, weights, self.features)
            for tree, weights in zip(trees, leaf_weights)
        ]

        @F.arrow_udf("struct<score: double, contributions: array<double>>")
        def tree_contributions(anchor: pa.Array, *columns: pa.Array) -> pa.Array:
            batch = Batch(dict(zip(used_features, columns)), len(anchor))
            scores = np.zeros(batch.size)
            totals = np.zeros((len(feature_index), batch.size))
            for tree, shap_table in zip(trees, shap_tables):
                leaf_indices = batch.leaf_numbers(tree).astype(np.intp)
                scores += tree.leaves.take(leaf_indices)
                for feature, values in shap_table.items():
                    totals[feature_index[feature]] += values.take(leaf_indices)
            contributions = pa.ListArray.from_arrays(
                np.arange(batch.size + 1) * len(feature_index), totals.T.ravel()
            )
            return pa.StructArray.from_arrays(
                [pa.array(scores), contributions], ["score", "contributions"]
            )

        baseline = F.lit(
            float(
                sum(tree.leaves @ weights for tree, weights in zip(trees, leaf_weights))
            )
        ).alias("baseline")
        explained_df = df.withColumn(
            "_explained", tree_contributions(*self._arguments(df))
        )
        return explained_df.select(*df.columns, baseline, "_explained.*")

    def leaf_counts(self, df: DataFrame) -> list[np.ndarray]:
        """Count the rows that reach each leaf, returning one array per tree."""
        inputs_df = df.select(*self._arguments(df))
        return self._summed(
            inputs_df.mapInArrow(
                partial(count_leaves, trees=self.trees), "slot bigint, rows bigint"
            )
        )

    def importances(self, leaf_counts: Sequence[np.ndarray]) -> dict[str, float]:
        """Compute feature importances from how much each feature's splits change predictions, scaled to sum to 100.

        A split's gain sums the squared differences between the leaf pairs it separates, weighted by their row counts.
        """
        gains = dict.fromkeys(self.features, 0.0)
        for tree, counts in zip(self.trees, leaf_counts):
            for level, split in enumerate(tree.splits):
                c1, c2 = counts.reshape(-1, 2, 1 << level).swapaxes(0, 1)
                v1, v2 = tree.leaves.reshape(-1, 2, 1 << level).swapaxes(0, 1)
                if split.feature in gains:
                    gains[split.feature] += float(
                        (c1 * c2 * (v1 - v2) ** 2 / np.maximum(c1 + c2, 1)).sum()
                    )
        total = sum(gains.values())
        return {
            name: 100 * gain / total if total else 0.0 for name, gain in gains.items()
        }

    def top_features(
        self, df: DataFrame, top_n: int = 15, leaf_counts: Sequence[np.ndarray] = ()
    ) -> DataFrame:
        """Return the most important features as (position, feature, importance), breaking ties by feature order."""
        importances = self.importances(leaf_counts or self.leaf_counts(df))
        ranked = sorted(importances.items(), key=lambda item: -item[1])[:top_n]
        rows = [(position, *item) for position, item in enumerate(ranked, 1)]
        return create_local_df(
            df.sparkSession, rows, "position int, feature string, importance double"
        )

    def staged_metrics(self, df: DataFrame) -> DataFrame:
        """Compute log loss and F1 after each boosting stage in a single scan. Requires a ``label`` column."""
        zero_rows = [
            (stage, tree.tree_id, 0.0, 0, 0, 0, 0)
            for stage, tree in enumerate(self.trees, 1)
        ]
        sums_df = create_local_df(df.sparkSession, zero_rows, _STAGE_SCHEMA)
        if self.trees:
            inputs_df = df.select("label", *model_inputs(df, self.used_features))
            sums_df = sums_df.union(
                inputs_df.mapInArrow(
                    partial(sum_stages, trees=self.trees), _STAGE_SCHEMA
                )
            )
        totals_df = sums_df.groupBy("trees", "tree_id").agg(
            *(F.sum(name).alias(name) for name in ("loss", *CONFUSION_COLUMNS))
        )
        return totals_df.select(
            "trees",
            "tree_id",
            F.try_divide("loss", case_count()).alias("logloss"),
            *metric_columns("f1"),
        )

    def _arguments(self, df: DataFrame) -> list[Column]:
        """Return the used features, preceded by a constant that gives the batch length even if no feature is used."""
        return [
            F.lit(0).cast("byte").alias("_anchor"),
            *model_inputs(df, self.used_features),
        ]

    def _summed(self, partial_counts_df: DataFrame) -> list[np.ndarray]:
        if not self.trees:
            return []
        end_offsets = np.cumsum([len(tree.leaves) for tree in self.trees])
        counts = np.zeros(end_offsets[-1])
        for slot, count in (
            partial_counts_df.where("rows > 0").groupBy("slot").sum("rows").collect()
        ):
            counts[slot] = count
        return np.split(counts, end_offsets[:-1])


def _read_tree(row: Row) -> Tree:
    """Deserialize a tree with exactly one value per leaf, filling omitted or missing values with 0."""
    if len(row.splits) > MAX_DEPTH:
        raise ValueError(f"tree {row.tree_id} has more than {MAX_DEPTH} levels")
    leaves = np.zeros(1 << len(row.splits))
    stored_values = [
        value if is_present(value) else 0.0 for value in row.leaves[: len(leaves)]
    ]
    leaves[: len(stored_values)] = stored_values
    return Tree(row.tree_id, tuple(map(_read_split, row.splits)), leaves)


def _read_split(row: Row | None) -> Split:
    if row is None:
        return Split(None)
    categories = None if row.categories is None else tuple(row.categories)
    return Split(
        row.feature, row.border if is_present(row.border) else None, categories
    )
