"""Exact Shapley values for a single symmetric tree, relative to a background dataset."""

import math
from collections.abc import Sequence

import numpy as np

from callyield.models.tree_batches import Tree


def leaf_contributions(
    tree: Tree, leaf_fractions: np.ndarray, features: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the per-leaf Shapley values of each feature that the tree splits on.

    ``leaf_fractions`` is the fraction of background rows in each leaf. This is sufficient because substituting the
    explained row's features into a background row only replaces the leaf index bits of those features' splits.
    """
    players = [
        name for name in features if any(split.feature == name for split in tree.splits)
    ]
    masks = [
        sum(
            1 << level
            for level, split in enumerate(tree.splits)
            if split.feature == name
        )
        for name in players
    ]
    leaf_ids = np.arange(len(tree.leaves))
    subsets = range(1 << len(players))

    def compute_expected_score(subset: int) -> np.ndarray:
        fixed_bits = sum(
            mask for player, mask in enumerate(masks) if subset >> player & 1
        )
        return (
            tree.leaves[(leaf_ids[:, None] & fixed_bits) | (leaf_ids & ~fixed_bits)]
            @ leaf_fractions
        )

    scores = list(map(compute_expected_score, subsets))
    return {
        name: sum(
            (scores[subset | 1 << player] - scores[subset])
            / (len(players) * math.comb(len(players) - 1, subset.bit_count()))
            for subset in subsets
            if not subset >> player & 1
        )
        for player, name in enumerate(players)
    }
