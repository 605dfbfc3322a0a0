"""Class-balanced gradient boosting of symmetric trees, with early stopping on validation AUC.

MLlib's boosting supports neither early stopping on AUC nor patience, and it scans the data once per level of every
tree: 3,000 passes for 500 trees. This implementation pipelines tree construction. Each pass starts a new tree, adds a
level to every tree in progress and computes the leaf values of the one at full depth, averaging one pass per tree.

As a result, splits are chosen from gradients that are stale by up to ``depth`` trees, while leaf values account for
all earlier trees. Every pass uses all rows and all categories.
"""

import logging
import random
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from callyield.models.boosting_blocks import (
    RESOLUTION,
    BinSplit,
    SplitCandidate,
    HistogramRequest,
    BoostingStep,
)
from callyield.models.boosting_rows import BoostingRows
from callyield.models.tree_batches import Split, Tree
from callyield.models.trees import MAX_DEPTH, TreeModel
from callyield.operators.sampling import SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters and limits on training cost.

    Each numeric feature has at most ``borders`` quantile thresholds. Above ``max_training_rows``, the jobs train and
    validate on a stratified sample of that size; they still score every row.

    Two settings trade quality for speed. Raising ``trees_per_pass`` saves passes, but splits are chosen from staler
    gradients. Sampling a random ``feature_share`` of the features per split diversifies trees grown concurrently.
    """

    max_trees: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    patience: int = 30
    l2: float = 3.0
    borders: int = 64
    max_training_rows: int = 5_000_000
    feature_share: float = 1.0
    trees_per_pass: int = 1
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.depth <= MAX_DEPTH or not 0 < self.feature_share <= 1:
            raise ValueError(
                f"the depth must be from 1 to {MAX_DEPTH} and the feature share above 0 and at most 1"
            )
        if (
            min(
                self.max_trees,
                self.learning_rate,
                self.patience,
                self.l2,
                self.trees_per_pass,
            )
            <= 0
        ):
            raise ValueError(
                "the numbers of trees, the learning rate, the patience and l2 must be positive"
            )
        if min(self.borders, self.max_training_rows) <= 0:
            raise ValueError(
                "the numbers of borders and of training rows must be positive"
            )


class Iteration(NamedTuple):
    """Training metrics after ``iter`` + 1 trees. Losses are class-balanced; the AUC is exact."""

    iter: int
    learn_logloss: float
    eval_auc: float
    eval_logloss: float
    passed_ms: int
    remaining_ms: int


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[TreeModel, list[Iteration]]:
    """Fit on rows with a 0/1 ``label``; rows flagged ``validation`` are used only for early stopping.

    Returns the model truncated to its best iteration, and the history of all iterations.
    """
    start_time, history, best = time.monotonic(), [], 0
    with BoostingRows(df, features, settings.borders) as data:
        for iteration, (losses, auc) in enumerate(
            _PipelinedTreeBuilder(data, settings).measured_trees()
        ):
            train_loss, eval_loss = (losses / data.sizes.clip(1)).mean(axis=1).tolist()
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            remaining_ms = (
                elapsed_ms * (settings.max_trees - iteration - 1) // (iteration + 1)
            )
            history.append(
                Iteration(
                    iteration, train_loss, auc, eval_loss, elapsed_ms, remaining_ms
                )
            )
            log.debug("%s", history[-1])
            if history[-1].eval_auc > history[best].eval_auc:
                best = iteration
            if iteration == min(settings.max_trees - 1, best + settings.patience):
                break
    log.info(
        "keeping %d of %d trees, validation AUC %.4f",
        best + 1,
        len(history),
        history[best].eval_auc,
    )
    trees = [
        _decode_binned_tree(tree_id, step, data)
        for tree_id, step in enumerate(data.steps[: best + 1], 1)
    ]
    return TreeModel(trees, features), history


class _PipelinedTreeBuilder:
    """Grows several trees at once. ``growing`` maps each unfinished tree's axis to its splits, oldest tree first."""

    def __init__(self, data: BoostingRows, settings: BoostingSettings):
        self.data = data
        self.settings = settings
        self.names = list(data.marks)
        self.growing: dict[int, list[BinSplit]] = {}
        self.lots = random.Random(settings.seed)

    def measured_trees(self) -> Iterator[tuple[np.ndarray, float]]:
        """Add trees to the ensemble indefinitely, yielding the losses and the AUC after each."""
        while True:
            trees = [
                *self.growing.values(),
                *([] for _ in range(self.settings.trees_per_pass)),
            ]
            self.growing = dict(enumerate(trees, len(self.names)))
            leaf_requests, split_requests = self._probes()
            losses, aucs, summaries = self.data.sums(
                trees, leaf_requests + split_requests, self.settings.l2
            )
            yield from zip(losses, aucs)
            for [tree], other_axes in leaf_requests:
                self._finish(tree, [summaries[tree, other] for other in other_axes])
            for tree_group, features in split_requests:
                for tree in tree_group:
                    self._deepen(
                        tree,
                        {feature: summaries[tree, feature] for feature in features},
                    )

    def _probes(self) -> tuple[list[HistogramRequest], list[HistogramRequest]]:
        """Build the histogram requests for leaf values and for split finding.

        Each full-depth tree is crossed with itself and earlier full-depth trees, and the rest with their candidate
        features. A deep and a shallow tree share joint histograms over the nodes of both, which halves the work.
        """
        complete = [
            tree
            for tree, splits in self.growing.items()
            if len(splits) == self.settings.depth
        ]
        incomplete = [tree for tree in self.growing if tree not in complete]
        tree_groups = [
            sorted({incomplete[i], incomplete[-1 - i]})
            for i in range((len(incomplete) + 1) // 2)
        ]
        sample_size = max(1, round(len(self.names) * self.settings.feature_share))
        return (
            [([tree], complete[: i + 1]) for i, tree in enumerate(complete)],
            [
                (group, sorted(self.lots.sample(range(len(self.names)), sample_size)))
                for group in tree_groups
            ],
        )

    def _deepen(self, tree: int, candidates: dict[int, SplitCandidate]) -> None:
        """Append the highest-scoring split to a tree. Ties go to the first candidate."""
        best_feature = max(candidates, key=lambda feature: candidates[feature][0])
        self.growing[tree].append(
            (best_feature, candidates[best_feature][1].ljust(256, b"\0"))
        )

    def _finish(self, tree: int, histograms: list[np.ndarray]) -> None:
        """Set each leaf value to a Newton step scaled by the learning rate.

        Gradients are first corrected for trees finished earlier in this pass, by adding each earlier leaf's value
        times the Hessian of the rows that the two leaves share.
        """
        *overlaps, leaf_sums = (histogram / RESOLUTION for histogram in histograms)
        gradient, hessian = leaf_sums.real, leaf_sums.imag
        for overlap, (_, previous_leaves) in zip(
            reversed(overlaps), reversed(self.data.steps)
        ):
            gradient += (overlap.imag * previous_leaves[:, None]).sum(0)
        leaf_values = (
            -self.settings.learning_rate * gradient / (hessian + self.settings.l2)
        )
        self.data.steps.append((self.growing.pop(tree), leaf_values))


def _decode_binned_tree(tree_id: int, step: BoostingStep, data: BoostingRows) -> Tree:
    """Convert a tree that splits on bin indices to one that splits on raw feature values."""
    bin_splits, leaf_values = step
    splits = []
    for feature_index, bin_mask in bin_splits:
        name = list(data.marks)[feature_index]
        values = tuple(
            value for value, selected in zip(data.marks[name], bin_mask[1:]) if selected
        )
        splits.append(
            Split(name, categories=values)
            if name in data.text
            else Split(name, min(values, default=None))
        )
    return Tree(tree_id, tuple(splits), leaf_values)
