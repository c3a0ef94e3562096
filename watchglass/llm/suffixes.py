"""Suffix array and longest common prefix (LCP) array of the repeated suffixes in one task's texts."""

from __future__ import annotations

import numpy as np

_COMPARISON_BATCH_SIZE = 2**20


def find_repeated_suffixes(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share ``min_lcp`` leading symbols with another, and each one's LCP with the next.

    LCP values below ``min_lcp`` are reported as 0. Every text in ``symbols`` must end with a unique
    sentinel. Suffixes are sorted by prefix doubling and dropped from the sort once their rank is
    unique, so natural-language text costs little more than a single sort of its words.
    """
    size = len(symbols)
    rank = np.empty(size, np.int64)
    positions = np.arange(size)
    tied = np.arange(size)
    keys, prefix_length, repeated = symbols, 1, tied
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        rank[tied] = np.maximum.accumulate(np.where(is_group_start, positions, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        positions = positions[is_tied]
        if prefix_length <= min_lcp:
            repeated = tied
        keys = rank[tied] * size + rank[tied + prefix_length]
        prefix_length = 2 * prefix_length

    suffixes = repeated[np.argsort(rank[repeated])]
    lcp = np.zeros(len(suffixes), np.int64)
    lcp[:-1] = _compute_lcp_array(symbols, suffixes)
    return suffixes, np.where(lcp >= min_lcp, lcp, 0)


def _compute_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    Adjacent suffixes need no comparison if the two suffixes starting one position earlier are also
    adjacent and share their first symbol: the LCP is one less than that of the earlier pair.
    """
    text_order = np.argsort(suffixes[:-1])
    left = suffixes[:-1][text_order]
    right = suffixes[1:][text_order]
    is_consecutive = (np.diff(left, prepend=-2) == 1) & (
        np.diff(right, prepend=-2) == 1
    )
    is_irreducible = ~(is_consecutive & (symbols[left - 1] == symbols[right - 1]))
    ends = left[is_irreducible] + _common_prefix_lengths(
        symbols, left[is_irreducible], right[is_irreducible]
    )
    lcp = np.empty(len(left), np.int64)
    lcp[text_order] = ends[np.cumsum(is_irreducible) - 1] - left
    return lcp


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, step = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        step = max(1, min(4 * step, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = lengths[active, None] + np.arange(step)
        left_block, right_block = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_block == right_block, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == step]
    return lengths
