"""Executor-side tree scoring, applied to one Arrow batch at a time."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callyield.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Split(NamedTuple):
    """A split condition: true for a string in ``categories`` or a number greater than ``border``."""

    feature: str | None
    border: float | None = None
    categories: tuple[str, ...] | None = None


class Tree(NamedTuple):
    """A symmetric tree: all rows use the same splits, and split i adds 2^i to the leaf index when true."""

    tree_id: int
    splits: tuple[Split, ...]
    leaves: np.ndarray


class Batch:
    """A batch of feature columns that caches split results, so a split shared by several trees is evaluated once."""

    def __init__(self, columns: Mapping[str, pa.Array], size: int):
        self.size = size
        self.outcomes = {}
        self.values = {name: _decode_column(column) for name, column in columns.items()}

    def holds(self, split: Split) -> np.ndarray:
        """Return a 0/1 mask of the rows that satisfy the split."""
        if split not in self.outcomes:
            values, dictionary = self.values.get(split.feature, (None, None))
            if dictionary is not None:
                mask = np.array(
                    [category in (split.categories or ()) for category in dictionary],
                    bool,
                ).take(values)
            elif values is not None and split.border is not None:
                mask = values > split.border
            else:
                mask = np.zeros(self.size, bool)
            self.outcomes[split] = mask.view(np.uint8)
        return self.outcomes[split]

    def leaf_numbers(
        self, tree: Tree, override_batch: "Batch | None" = None
    ) -> np.ndarray:
        """Return each row's leaf index. Features in the single-row ``override_batch`` replace every row's values."""
        indices = np.zeros(self.size, np.min_scalar_type(len(tree.leaves) - 1))
        for split in reversed(tree.splits):
            indices += indices
            indices += (
                override_batch
                if override_batch and split.feature in override_batch.values
                else self
            ).holds(split)
        return indices

    def margins(
        self, trees: Sequence[Tree], overrides: Mapping[str, object] | None = None
    ) -> np.ndarray:
        """Return each row's log-odds, the sum of its leaf values across all trees."""
        override_batch = overrides and Batch(
            {name: pa.array([value]) for name, value in overrides.items()}, 1
        )
        total = np.zeros(self.size)
        for tree in trees:
            total += tree.leaves.take(self.leaf_numbers(tree, override_batch))
        return total


def count_leaves(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count per leaf as (slot, rows), where ``slot`` is a flat leaf index across all trees."""
    leaf_counts = [np.zeros(len(tree.leaves), np.int64) for tree in trees]
    for batch in map(_decode_batch, batches):
        for tree, counts in zip(trees, leaf_counts):
            counts += np.bincount(batch.leaf_numbers(tree), minlength=len(counts))
    flat_counts = np.concatenate(leaf_counts)
    yield pa.record_batch({"slot": np.arange(len(flat_counts)), "rows": flat_counts})


def score_and_count(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's ``_kept`` columns and ``margin``, then a final row with only the partition's leaf ``counts``."""
    leaf_counts = [np.zeros(len(tree.leaves), np.int64) for tree in trees]
    schema = None
    for records in batches:
        batch = Batch(
            {name: records[name] for name in records.schema.names[1:]}, records.num_rows
        )
        margins = np.zeros(batch.size)
        for tree, counts in zip(trees, leaf_counts):
            leaf_indices = batch.leaf_numbers(tree).astype(np.intp)
            margins += tree.leaves.take(leaf_indices)
            counts += np.bincount(leaf_indices, minlength=len(counts))
        null_counts = pa.nulls(batch.size, pa.list_(pa.int64()))
        scored_batch = pa.record_batch(
            {"_kept": records["_kept"], "margin": margins, "counts": null_counts}
        )
        schema = scored_batch.schema
        yield scored_batch
    if schema:
        yield pa.RecordBatch.from_pylist(
            [{"counts": [n for counts in leaf_counts for n in counts.tolist()]}], schema
        )


def sum_stages(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's total log loss and confusion matrix counts after each boosting stage."""
    loss = np.zeros(len(trees))
    confusion = np.zeros((4, len(trees)), np.int64)
    for batch in map(_decode_batch, batches):
        y_true = batch.values["label"][0] == 1
        loss_sign = np.where(y_true, -1.0, 1.0)
        margin = np.zeros(batch.size)
        for stage, tree in enumerate(trees):
            margin += tree.leaves.take(batch.leaf_numbers(tree))
            loss[stage] += (
                np.log1p(np.exp(-np.abs(margin))).sum()
                + np.maximum(loss_sign * margin, 0).sum()
            )
            y_pred = margin >= 0
            confusion[:, stage] += [
                np.count_nonzero(pred & actual)
                for pred in (y_pred, ~y_pred)
                for actual in (y_true, ~y_true)
            ]
    stages = {
        "trees": np.arange(1, len(trees) + 1, dtype=np.int32),
        "tree_id": [tree.tree_id for tree in trees],
    }
    yield pa.record_batch(
        {**stages, "loss": loss, **dict(zip(("tp", "fp", "fn", "tn"), confusion))}
    )


def _decode_batch(records: pa.RecordBatch) -> Batch:
    return Batch(dict(zip(records.schema.names, records.columns)), records.num_rows)


def _decode_column(column: pa.Array) -> tuple[np.ndarray, list[str] | None]:
    """Return (values, None) for a numeric column, with nulls as NaN, or (indices, dictionary) for a string column."""
    if column.type not in (pa.string(), pa.large_string()):
        return column.to_numpy(zero_copy_only=False), None
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_pylist()
