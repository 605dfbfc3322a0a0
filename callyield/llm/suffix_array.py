"""Find repeated substrings in a token stream using a suffix array."""

import numpy as np

from callyield.llm.arrays import changes


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling; return the order and each position's rank.

    Tokens are non-negative integers. Suffixes with the same first ``depth`` tokens have equal ranks. Sorting deeper is
    unnecessary, because a longer repeat consists of overlapping repeats of this length.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        rank_pairs = ranks << 32
        rank_pairs[: max(len(ranks) - step, 0)] |= ranks[step:]
        order = np.argsort(rank_pairs)
        ranks[order] = np.cumsum(changes(rank_pairs[order]))
        sorted_depth += step
        if sorted_depth >= depth:
            return order, ranks


def repeats(
    tokens: np.ndarray, page_indices: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one start position for each substring of ``length`` tokens that occurs in at least ``min_pages`` pages.

    ``page_indices`` holds the page index of each token, in ascending order.
    """
    order, ranks = suffix_array(tokens, length)
    order = order[order + length <= len(tokens)]
    order = order[page_indices[order] == page_indices[order + length - 1]]
    sorted_ranks = ranks[order]
    rank_page_pairs = np.sort(sorted_ranks << 32 | page_indices[order])
    page_counts = np.bincount(
        rank_page_pairs[changes(rank_page_pairs)] >> 32, minlength=len(tokens) + 1
    )
    return order[changes(sorted_ranks) & (page_counts[sorted_ranks] >= min_pages)]
