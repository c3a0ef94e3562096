"""The looping texts are made up for the tests."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import physical_plan
from watchglass.llm.periodic_runs import (
    RunRule,
    find_runs,
    find_runs_in_texts,
    most_repeated_run,
)
from watchglass.llm.suffixes import find_repeated_suffixes


def brute_force_runs(tokens, rule=RunRule()):
    """Find runs by trying every period at every position, keeping the first (smallest) period for each span."""
    token_ids = np.unique(tokens, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(tokens) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(rule.min_words, rule.min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(tokens, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(tokens) if pos not in dropped]


REPETITIVE_WORDS = st.recursive(
    st.lists(st.sampled_from(["a", "b", "é"]), max_size=4),
    lambda inner: st.builds(
        lambda parts, n: sum(parts, []) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=6,
)


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 7))
@settings(deadline=None)
def test_suffix_order_and_lcp_lengths_match_brute_force(text, min_lcp):
    text = [*text, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    adjacent_pairs = zip(suffix_array, suffix_array[1:])
    lcp_entries = [
        (a, b, next(k for k in range(len(text)) if text[a + k] != text[b + k]))
        for a, b in adjacent_pairs
    ]
    suffixes, lcp_lengths = find_repeated_suffixes(np.array(text), min_lcp)
    actual = [entry for entry in zip(suffixes, suffixes[1:], lcp_lengths) if entry[2]]
    assert actual == [entry for entry in lcp_entries if entry[2] >= min_lcp]


@given(
    st.lists(REPETITIVE_WORDS, min_size=1, max_size=3),
    st.builds(RunRule, st.integers(1, 24), st.integers(2, 4)),
)
@settings(deadline=None, max_examples=400)
def test_runs_match_brute_force(texts, rule):
    for tokens, actual in zip(
        texts,
        find_runs_in_texts(pa.array(map(" ".join, texts)), rule).to_pylist(),
        strict=True,
    ):
        expected = brute_force_runs(tokens, rule)
        assert [tuple(run.values()) for run in actual["runs"]] == expected
        assert actual["collapsed"] == " ".join(collapse_runs(tokens, expected))
        assert actual["n_words"] - actual["n_dropped"] == len(
            collapse_runs(tokens, expected)
        )


def test_finds_all_nested_runs_in_fibonacci_word():
    previous, tokens = ["a"], ["a", "b"]
    while len(tokens) < 2000:
        previous, tokens = tokens, tokens + previous
    actual = find_runs_in_texts(pa.array([" ".join(tokens)]), RunRule())[0][
        "runs"
    ].as_py()
    assert [tuple(run.values()) for run in actual] == brute_force_runs(tokens)
    assert len(actual) > 100


def test_thresholds_whitespace_and_edge_cases(spark):
    phrase = [f"w{i}" for i in range(10)]
    texts = [
        "go " * 23,
        " Start:\n" + "go\t" * 24 + "\nstop.  ",
        " ".join((phrase * 3)[:-1]),
        " ".join(phrase * 3),
        "go Go " * 6 + "go go " * 12,
        None,
        "",
        " \n",
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*enumerate(texts), (3, texts[3]), (None, texts[1])],
        )
    )
    runs_df = find_runs(docs)
    rows = collect_by_id(runs_df)
    runs_by_id = {doc_id: row.runs for doc_id, row in rows.items() if row.runs}
    assert runs_by_id == {1: [(1, 24, 1)], 3: [(0, 30, 10)], None: [(1, 24, 1)]}
    assert [rows[doc_id].collapsed for doc_id in (0, 1, 5, 6, 7)] == [
        texts[0],
        " Start:\ngo\t\nstop.  ",
        "",
        "",
        " \n",
    ]
    assert [rows[doc_id].n_words for doc_id in range(4, 8)] == [24, 0, 0, 0]
    assert runs_df.count() == len(texts) + 2
    assert "Exchange" not in physical_plan(runs_df)
    assert find_runs(documents(spark, [])).collect() == []


def test_very_long_texts(spark):
    table_of_zeros = " ".join(f"row{i} " + "0 " * 400 for i in range(400))
    texts = [
        "again " * 200_000,
        generate_text("long", 200_000) + " tick tock" * 12,
        table_of_zeros,
        f"{generate_text(1, 50_000)} " * 3,
    ]
    rows = collect_by_id(find_runs(documents(spark, texts)))
    assert [rows[doc_id].runs for doc_id in (0, 1, 3)] == [
        [(0, 200_000, 1)],
        [(200_000, 24, 2)],
        [(0, 150_000, 50_000)],
    ]
    assert rows[2].runs == [(401 * i + 1, 400, 1) for i in range(400)]


def test_most_repeated_run_returns_first_on_ties(spark):
    rng = random.Random(0)
    repeated_phrases = [
        " ".join(words(seed, rng.choice([6, 8, 12])) * rng.choice([4, 5]))
        for seed in range(80)
    ]
    texts = [" ".join(repeated_phrases[doc_id::20]) for doc_id in range(20)] + [
        "no run"
    ]
    for row in (
        find_runs(documents(spark, texts))
        .withColumn("best", most_repeated_run("runs"))
        .collect()
    ):
        runs = brute_force_runs(re.findall(r"\S+", texts[row.doc_id]))
        assert row.best == max(
            runs, key=lambda run: Fraction(run[1], run[2]), default=None
        )


def test_run_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
