import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from watchglass.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    PrefixTrie,
    count_tokens,
    load_piece_scores,
)

PIECES = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -3.0,
    " ab": -4.0,
    "bab": -6.0,
    "aaa": -2.5,
}


def enumerate_segmentations(word, pieces, fallback_score):
    """Yield ``(score, token_count)`` for every possible segmentation of the word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in pieces or end == 1:
            score, token_count = (
                (pieces[word[:end]], 1)
                if word[:end] in pieces
                else (fallback_score, len(word[0].encode()))
            )
            yield from (
                (score + suffix_score, token_count + suffix_count)
                for suffix_score, suffix_count in enumerate_segmentations(
                    word[end:], pieces, fallback_score
                )
            )


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-9, -1).map(float),
        max_size=12,
    ),
    st.lists(st.text("abé", min_size=1, max_size=8), max_size=8),
    st.sampled_from([3, 1000]),
)
@settings(deadline=None)
def test_token_count_matches_an_optimal_segmentation(pieces, pre_tokens, max_nodes):
    trie = PrefixTrie(pieces, max_nodes)
    for word in pre_tokens:
        segmentations = set(enumerate_segmentations(word, pieces, trie.fallback))
        assert (max(segmentations)[0], trie[word]) in segmentations
        assert len(trie.scores) <= max_nodes


def test_long_pre_token_is_counted_in_constant_memory():
    trie = PrefixTrie(PIECES, 1000)
    pre_token = "abaaa" * 40_000
    tracemalloc.start()
    count = trie[pre_token]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 80_000 and len(trie.scores) <= 1000 and peak_bytes < len(pre_token)


def test_shared_prefixes_are_scored_once():
    trie = PrefixTrie(PIECES, 1000)
    assert [trie[word] for word in (" abab", " abba", " ab", " abab")] == [2, 3, 1, 2]
    assert len(trie.scores) == len(
        ["", " ", " a", " ab", " aba", " abab", " abb", " abba"]
    )


def test_tie_break_prefers_longer_last_piece():
    assert PrefixTrie({"a": -1.0, "aa": -2.0}, 10)["aa"] == 1


def test_counts_match_reference_unigram_tokenizer(spark):
    pieces = load_piece_scores()
    byte_pieces = [(f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)]
    reference_tokenizer = Unigram(
        [("<unk>", 0.0), *pieces.items(), *byte_pieces], 0, byte_fallback=True
    )
    texts = [
        "The quick brown fox, 1984!\n\n\tIndented   code();  ",
        "naïve 日本語 🦊🦊",
    ]
    texts += [generate_text(1, 200, "bb"), generate_text(2, 200, "cc")]
    pre_tokens = [PRE_TOKEN_PATTERN.findall(" " + text) for text in texts]
    assert ["".join(parts) for parts in pre_tokens] == [" " + text for text in texts]
    expected = [
        sum(len(reference_tokenizer.tokenize(part)) for part in parts)
        for parts in pre_tokens
    ]
    assert [
        row.n_tokens
        for row in sorted(count_tokens(documents(spark, texts), pieces).collect())
    ] == expected


def test_handles_null_blank_long_and_duplicate_rows(spark):
    rows = [(0, None), (1, ""), (2, " "), (3, "a" * 600_000), (4, "ab é"), (4, "ab é")]
    result = count_tokens(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)),
        PIECES,
        max_nodes=100,
    )
    expected = [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 1, 1, 2),
        (3, 600_000, 1, 200_001),
        (4, 5, 2, 4),
        (4, 5, 2, 4),
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), PIECES).collect() == []


def test_missing_model_file_raises(tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        load_piece_scores()
    with pytest.raises(OSError):
        load_piece_scores(str(tmp_path / "missing.model"))
