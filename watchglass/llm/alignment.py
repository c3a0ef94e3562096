"""Sequence alignment on word lists, used to verify candidate matches within a task."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from operator import itemgetter

# Gap penalty for each unmatched text word between two matches. Each match scores 1.
GAP_COST = 0.4


def longest_common_subsequence(
    item: Sequence[Hashable], text: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the ``(item index, text index)`` pairs of an LCS, preferring an early end and a late start.

    Uses the bit-parallel algorithm (Hyyrö, 2004): each row of the dynamic programming table is one
    integer, with a zero bit wherever the LCS length increases.
    """
    match_masks = defaultdict(int)
    for pos, word in enumerate(item):
        match_masks[word] |= 1 << pos
    full_mask = (1 << len(item)) - 1
    rows = [full_mask]
    for word in text:
        matched = rows[-1] & match_masks.get(word, 0)
        rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & full_mask)

    n_unmatched = rows[-1].bit_count()
    pairs = []
    i = len(item)
    j = next(end for end, row in enumerate(rows) if row.bit_count() == n_unmatched)
    while i and j:
        if item[i - 1] == text[j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif rows[j] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def trim_outlier_matches(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Drop leading and trailing matches that are far from the rest in the text and likely coincidental."""
    best_slice = slice(0)
    best_score = 0.0
    start = 0
    score = 0.0
    for end, (_, text_pos) in enumerate(pairs):
        score -= GAP_COST * (text_pos - pairs[end - 1][1] - 1) if end else 0
        if score <= 0:
            start, score = end, 0.0
        score += 1
        if score > best_score:
            best_slice = slice(start, end + 1)
            best_score = score
    return pairs[best_slice]


def longest_common_substring(
    item: Sequence[Hashable], text: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of the longest contiguous match. Ties go to the earliest match in the text."""
    word_to_char = {
        word: chr(code_point) for code_point, word in enumerate(set(item), 1)
    }
    item_str, text_str = (
        "".join([word_to_char.get(word, "\0") for word in words])
        for words in (item, text)
    )
    text_start = length = 0
    for pos in range(len(text_str)):
        while (
            pos + length < len(text_str)
            and text_str[pos : pos + length + 1] in item_str
        ):
            text_start, length = pos, length + 1
    item_start = item_str.find(text_str[text_start : text_start + length])
    return [(item_start + offset, text_start + offset) for offset in range(length)]


def find_best_chain(segments: Iterable[list[tuple[int, int]]]) -> list[tuple[int, int]]:
    """Return the highest-scoring chain of match segments, after gap penalties.

    Chained segments must be in order in both sequences. Matches that overlap the previous segment in the
    text are dropped. Ties go to the earliest chain in the text.
    """
    chains: list[tuple[float, list[tuple[int, int]], tuple | None]] = []
    for pairs in sorted(filter(None, segments), key=lambda pairs: pairs[0][::-1]):
        candidates = [(len(pairs), pairs, None)]
        for previous in chains:
            i, j = previous[1][-1]
            if i < pairs[0][0] and j < pairs[-1][1]:
                suffix = pairs[bisect_right(pairs, j, key=itemgetter(1)) :]
                candidates.append(
                    (
                        previous[0] + len(suffix) - GAP_COST * (suffix[0][1] - j - 1),
                        suffix,
                        previous,
                    )
                )
        chains.append(max(candidates, key=itemgetter(0)))
    node = max(chains, key=itemgetter(0), default=None)
    best_segments = []
    while node:
        _, pairs, node = node
        best_segments.append(pairs)
    return [pair for pairs in reversed(best_segments) for pair in pairs]
