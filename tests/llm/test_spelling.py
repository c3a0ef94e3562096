"""The words and their misspellings are made up for the tests."""

import random
from itertools import combinations, permutations

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from watchglass.llm import spelling
from watchglass.llm.spelling import (
    PartEnum,
    extract_words,
    find_one_edit_pairs,
    group_spelling_variants,
)


def is_one_edit(word, other):
    word, other = sorted((word, other), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(word)
    )
    return (
        word != other
        and word[prefix_len + (len(word) == len(other)) :] == other[prefix_len + 1 :]
    )


def brute_force_groups(counts, dominance=5):
    neighbours = {word: [] for word in counts}
    for word, other in combinations(counts, 2):
        if is_one_edit(word, other):
            neighbours[word].append(other)
            neighbours[other].append(word)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbours.items()
        if counts[parent] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def occurrences(spark, counts):
    return table(
        spark,
        "word string",
        [(word,) for word, count in counts.items() for _ in range(count)],
    )


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(2, 3), PartEnum(3, 1), PartEnum(crowd=2)],
    ids=["plain", "2x3", "3x1", "split"],
)
def test_one_edit_pairs_match_brute_force_for_every_scheme(spark, scheme):
    rng = random.Random(0)
    vocabulary = sorted(
        {"".join(rng.choices("abé𝔁", k=rng.randint(1, 8))) for _ in range(900)}
    )
    pairs = find_one_edit_pairs(
        table(spark, "word string, n long", [(word, 1) for word in vocabulary]), scheme
    ).collect()
    expected = [pair for pair in combinations(vocabulary, 2) if is_one_edit(*pair)]
    assert sorted(tuple(sorted((pair.word, pair.other))) for pair in pairs) == expected


def test_oversized_anagram_bucket_is_split_before_join(spark, as_if_large, monkeypatch):
    anagrams = ["opening" + "".join(letters) for letters in permutations("abcdef")]
    max_bucket_sizes = []
    original_verified = spelling._verified

    def verified_spy(entries):
        max_bucket_sizes.append(
            entries.groupBy("key").count().groupBy().max("count").first()[0] or 0
        )
        return original_verified(entries)

    monkeypatch.setattr(spelling, "_verified", verified_spy)
    vocabulary = table(
        spark,
        "word string, n long",
        [(word, 1) for word in [*anagrams, "openingabcde"]],
    )
    assert find_one_edit_pairs(vocabulary, PartEnum(crowd=30)).count() == 6
    assert 0 < max(max_bucket_sizes) <= 30


def test_variant_groups_handle_chains_ties_and_thresholds(spark):
    long_word = "ab" * 20_000
    counts = {
        **{"station": 700, "stetion": 125, "stetian": 25, "stetiam": 5},
        **{"colour": 25, "colöur": 25, "colzur": 5},
        **{"listen": 24, "listens": 5, "lisent": 5},
        **{long_word: 25, long_word[1:]: 5},
    }
    words_df = with_conflicting_columns(
        occurrences(spark, {**counts, "statio": 4, "color": 500, None: 9, "": 9})
    )
    actual = [tuple(row) for row in group_spelling_variants(words_df).collect()]
    assert_same_rows(actual, brute_force_groups(counts))
    assert {
        ("stetiam", "stetian", "station", 5, 1, 25),
        ("colzur", "colour", "colour", 5, 2, 25),
    } < set(actual)
    assert ("listens", None, "listens", 5, 1, None) in actual


def test_extract_words_lowercases_only_ascii_letters(spark):
    rows = [
        (1, "ÉCOLE, Straße2x l'Œuf"),
        (1, "Twice"),
        (1, "Twice"),
        (None, "no"),
        (2, None),
        (3, ""),
    ]
    actual = extract_words(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), min_length=2
    )
    assert_same_rows(
        actual,
        [
            (1, "École"),
            (1, "straße"),
            (1, "uf"),
            (1, "twice"),
            (1, "twice"),
            (None, "no"),
        ],
    )


def test_empty_table(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).collect() == []


def test_part_enum_rejects_too_few_parts():
    with pytest.raises(ValueError):
        PartEnum(parts=2)
