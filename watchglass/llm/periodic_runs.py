"""Detect periodic runs of words, such as repetition loops in generated text, using maximal pairs.

A run of period ``q`` corresponds to a word sequence that occurs twice, ``q`` positions apart, with
different preceding words and different following words. These maximal pairs are enumerated by merging the
children of each LCP-interval tree node bottom-up, with positions grouped by their preceding word
(Gusfield, 1997; Abouelhoda, Kurtz and Ohlebusch, 2004). A pair forms a run if its distance is small enough
relative to its length. Documents are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from watchglass.functions.text import WHITESPACE
from watchglass.llm.matrices import to_list_array
from watchglass.llm.suffixes import find_repeated_suffixes
from watchglass.llm.texts import (
    byte_view,
    iter_chunks,
    segment_ids,
    stretches,
    sanitize_text,
)

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed string"
_IS_WORD_BYTE = bytes(chr(byte) not in WHITESPACE for byte in range(256))


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions of its smallest period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("a run has at least one word and two repeats")

    @property
    def min_shared(self) -> int:
        """The minimum overlap, in words, between a run and itself shifted by one period."""
        return self.min_words - self.min_words // self.min_repeats

    def periods(self, match_length: int) -> range:
        """Return the distances at which two occurrences of ``match_length`` words form a run."""
        return range(
            max(self.min_words - match_length, 1),
            match_length // (self.min_repeats - 1) + 1,
        )


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``(doc_id, n_words, runs, n_dropped, collapsed)`` for every row, including duplicates.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists all maximal
    spans that satisfy the rule, sorted by ``start`` and then ``period``; runs may overlap or nest.
    ``collapsed`` is the text with every word after the first period of a run removed, along with its
    leading whitespace; a text without runs is unchanged. Null text is treated as empty. Texts are never
    truncated, and memory use is proportional to the word count. Null doc_ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """

    @arrow_udf(_RUNS_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [find_runs_in_texts(texts[chunk], rule) for chunk in iter_chunks(texts)]
        )

    return docs.select("doc_id", find_runs_udf(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_runs_in_texts(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    """Compute the :func:`find_runs` results for an Arrow array of non-null texts."""
    data, offsets = byte_view(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    word_starts, word_lengths = stretches(offsets, is_word_byte)
    first_word = np.searchsorted(word_starts, offsets)
    n_words = np.diff(first_word)
    word_text_ids = segment_ids(n_words)

    # Give each text its own symbol range and end sentinel so that repeats cannot cross text boundaries.
    words = _to_string_array(
        data[is_word_byte], np.append(0, np.cumsum(word_lengths))
    ).dictionary_encode()
    alphabet_size = len(words.dictionary) + 1
    symbols = np.insert(
        word_text_ids * alphabet_size + words.indices.to_numpy() + 1,
        first_word[1:],
        np.arange(len(texts)) * alphabet_size,
    )
    symbol_starts, run_lengths, periods = _compute_runs(symbols, rule)
    run_text_ids = symbols[symbol_starts] // alphabet_size
    run_starts = symbol_starts - run_text_ids

    coverage_deltas = np.zeros(len(word_starts) + 1, np.int64)
    np.add.at(coverage_deltas, run_starts + periods, 1)
    np.add.at(coverage_deltas, run_starts + run_lengths, -1)
    is_dropped = np.cumsum(coverage_deltas[:-1]) > 0
    runs = pa.StructArray.from_arrays(
        [run_starts - first_word[run_text_ids], run_lengths, periods],
        ["start", "length", "period"],
    )
    columns = {
        "n_words": n_words,
        "runs": to_list_array(runs, np.bincount(run_text_ids, minlength=len(texts))),
        "n_dropped": np.bincount(word_text_ids[is_dropped], minlength=len(texts)),
        "collapsed": _remove_words(
            data, offsets, word_starts + word_lengths, is_dropped
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns)


class _PositionBuckets:
    """Suffix positions under a tree node, grouped by position bucket and preceding word.

    Only positions within one period of each other can form a run. Buckets are about as wide as the
    node's maximum period, so all candidates lie in three adjacent buckets and no sorting is needed.
    """

    def __init__(self, word: int, positions: list[int]) -> None:
        self.size = len(positions)
        self._width = 0
        self._cells = {0: {word: positions}}

    def entries(self) -> Iterator[tuple[int, int]]:
        return (
            (word, pos)
            for bucket in self._cells.values()
            for word, positions in bucket.items()
            for pos in positions
        )

    def absorb(
        self, other: _PositionBuckets, periods: range
    ) -> Iterator[tuple[int, int]]:
        """Merge a sibling's positions, yielding ``(start, distance)`` for left-maximal pairs at a distance in ``periods``."""
        if not periods.stop <= self._width <= 2 * periods.stop:
            entries, self._width, self._cells = self.entries(), periods.stop, {}
            self._add(entries)
        for word, pos in other.entries():
            for bucket_id in range(pos // self._width - 1, pos // self._width + 2):
                for candidate_word, candidates in self._cells.get(
                    bucket_id, {}
                ).items():
                    if candidate_word != word:
                        yield from (
                            (min(pos, candidate), abs(pos - candidate))
                            for candidate in candidates
                            if abs(pos - candidate) in periods
                        )
        self._add(other.entries())
        self.size += other.size

    def _add(self, entries: Iterator[tuple[int, int]]) -> None:
        for word, pos in entries:
            self._cells.setdefault(pos // self._width, {}).setdefault(word, []).append(
                pos
            )


def _maximal_pairs(
    symbols: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, distance, match_length)`` for maximal pairs whose distance is a valid period under the rule.

    Each node is a suffix array interval. If all its positions have the same preceding word, it has no
    maximal pairs and needs no buckets. Otherwise, the smaller child is always merged into the larger.
    """
    suffixes, lcp = find_repeated_suffixes(symbols, rule.min_shared)
    preceding_words = symbols[suffixes - 1]
    preceding_word_changes = np.cumsum(
        np.diff(preceding_words, prepend=-1) != 0
    ).tolist()

    def get_or_create_buckets(
        buckets: _PositionBuckets | None, first: int, end: int
    ) -> _PositionBuckets:
        return buckets or _PositionBuckets(
            int(preceding_words[first]), suffixes[first:end].tolist()
        )

    node_stack: list[tuple[int, int, _PositionBuckets | None]] = []
    for last, next_depth in enumerate(lcp.tolist()):
        first, buckets = last, None
        while node_stack and node_stack[-1][0] >= next_depth:
            middle, (depth, first, left_buckets) = first, node_stack.pop()
            if preceding_word_changes[first] != preceding_word_changes[last]:
                children = get_or_create_buckets(
                    left_buckets, first, middle
                ), get_or_create_buckets(buckets, middle, last + 1)
                smaller, buckets = sorted(children, key=lambda child: child.size)
                yield from (
                    (*pair, depth)
                    for pair in buckets.absorb(smaller, rule.periods(depth))
                )
        if next_depth:
            node_stack.append((next_depth, first, buckets))


def _compute_runs(symbols: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return run starts, lengths and periods. A span also matches at multiples of its period, so keep the smallest."""
    min_periods: dict[tuple[int, int], int] = {}
    for start, distance, match_length in _maximal_pairs(symbols, rule):
        span = start, distance + match_length
        min_periods[span] = min(distance, min_periods.get(span, distance))
    runs = sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3).T[[0, 2, 1]]


def _remove_words(
    data: np.ndarray, offsets: np.ndarray, word_ends: np.ndarray, is_dropped: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their leading whitespace.

    A text's first word is never dropped, so each removed range spans from one word end to another.
    """
    split_points = word_ends[np.flatnonzero(np.diff(is_dropped, append=False))]
    segment_sizes = np.diff(split_points, prepend=0, append=len(data))
    removed_bytes = np.append(0, np.cumsum(segment_sizes[1::2]))[
        np.searchsorted(split_points[1::2], offsets, "right")
    ]
    return _to_string_array(
        data[np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)],
        offsets - removed_bytes,
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
