"""Improved consistent weighted sampling (Ioffe, 2010), and the exact weighted Jaccard similarity that it estimates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callyield.llm.arrays import (
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
    unpack_arrays,
)

SHINGLES_PER_BLOCK = 256
SEED = 2010


class Sampler:
    """Weighted MinHash sampler. Two vectors' samples collide with probability equal to their weighted Jaccard index."""

    def __init__(self, num_samples: int):
        self._salts = np.random.default_rng(SEED).integers(
            0, 1 << 32, (5, 1, num_samples), np.uint32
        )
        self._columns = np.arange(num_samples)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected shingle and its quantized log weight."""
        min_rank = np.full(len(self._columns), np.inf)
        selected = np.zeros((2, len(self._columns)), np.int64)
        for start in range(0, len(shingles), SHINGLES_PER_BLOCK):
            block = slice(start, start + SHINGLES_PER_BLOCK)
            uniform = self._uniform(shingles[block])
            rate = -np.log(uniform[0] * uniform[1])
            scale = -np.log(uniform[2] * uniform[3])
            shift = uniform[4]
            level = np.floor(
                np.log(weights[block, None], dtype=np.float32) / rate + shift
            )
            log_rank = np.log(scale) - rate * (level - shift + 1)
            best = log_rank.argmin(axis=0), self._columns
            selected = np.where(
                log_rank[best] < min_rank,
                [shingles[block][best[0]], level[best].astype(np.int64)],
                selected,
            )
            min_rank = np.minimum(min_rank, log_rank[best])
        return combine_hashes(selected)

    def _uniform(self, shingles: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per (shingle, sample) pair, determined only by that pair."""
        low, high = (
            np.ascontiguousarray(shingles).view(np.uint32).reshape(-1, 2).T[:, :, None]
        )
        state = (low ^ self._salts) * np.uint32(0x85EBCA6B)
        state ^= state >> 15
        state += high
        state *= np.uint32(0xC2B2AE35)
        return ((state >> 8) | 1).view(np.int32).astype(np.float32) * np.float32(
            2.0**-24
        )


def find_spanning_edges(vectors: pa.Table, threshold: float) -> pa.Table:
    """Return spanning edges that connect rows sharing an LSH band and meeting the similarity threshold.

    Rows already in the same component, by ``root`` or through an earlier edge, are not compared, so a cluster of
    mutual near-duplicates costs one comparison per row.
    """
    keys = vectors["text_key"].to_numpy()
    components = vectors["root"].to_numpy().copy()
    bands = unpack_arrays(vectors["bands"], np.int64).reshape(len(keys), -1)
    shared = vectors["shared"].to_numpy()
    private = vectors["private"].to_numpy()
    distinct, codes = np.unique(
        unpack_arrays(vectors["shingles"], np.int64), return_inverse=True
    )
    weights = unpack_arrays(vectors["weights"], np.float32)
    sizes = pc.binary_length(vectors["weights"]).to_numpy() // weights.itemsize
    offsets = sizes_to_offsets(sizes)
    totals = shared + private
    dense_weights = np.zeros(len(distinct), np.float32)

    edges, order = [], np.argsort(private / totals)
    for start, row in enumerate(order[:-1], 1):
        others = order[start:][components[order[start:]] != components[row]]
        min_overlap = threshold / (1 + threshold) * (totals[others] + totals[row])
        eligible = (np.minimum(shared[others], shared[row]) >= min_overlap) & (
            bands[others] == bands[row]
        ).any(axis=1)
        if not eligible.any():
            continue
        others = others[eligible]
        row_slice = slice(offsets[row], offsets[row + 1])
        indices = concat_ranges(offsets[others], sizes[others])
        dense_weights[codes[row_slice]] = weights[row_slice]
        minima = np.minimum(dense_weights[codes[indices]], weights[indices])
        dense_weights[codes[row_slice]] = 0
        matches = others[
            np.add.reduceat(
                minima, sizes_to_offsets(sizes[others])[:-1], dtype=np.float64
            )
            >= min_overlap[eligible]
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(keys[row], key) for key in keys[matches[first_indices]]]
        components[np.isin(components, matched_components, kind="sort")] = components[
            row
        ]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
