"""Tests for dictionary matching on synthetic texts, checked against plain Python reference implementations."""

import random
import re
import string

import pytest

from tests.support import assert_same_rows, make_input_df, collect_tuples
from watchglass.operators import dictionary
from watchglass.operators.matching import match_phrases, match_words
from watchglass.operators.mentions import extract_complaint_mentions
from watchglass.operators.topics import TopicPattern, classify

TERMS = [
    "acme",
    "o'neil",
    "café",
    "ab",
    "acme bank",
    "bank of acme",
    "one two three four",
    "a-b",
    "",
]
PUNCTUATION = str.maketrans("", "", string.punctuation.replace("'", ""))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(2)
    tokens = [
        "(Acme),",
        "ACME",
        "O'Neil",
        "CAFÉ",
        "cafe",
        "a-b",
        "bank",
        "of",
        "...",
        "🙂🙂",
        "acme\xa0x",
        "y" * 450,
    ]
    separators = [" ", " ", "  ", "\n", "\t\x0b", "\r\n", " " * 60]
    random_texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(length))
        for length in (1, 2, 5, 40, 3000)
    ]
    return list(
        enumerate(
            [
                *random_texts,
                None,
                "",
                "   ",
                "  acme",
                " " * 900 + "ab",
                "one two three four",
                "acme bank. acme bank",
            ]
        )
    )


@pytest.fixture
def terms(spark):
    return dictionary.get_current_terms(
        make_input_df(spark, "watch_terms", [{"term": term} for term in TERMS])
    ).select("term_key")


def test_match_words_returns_offsets_and_context(spark, texts, terms, either_size):
    expected = [
        (
            text_id,
            token[0].translate(PUNCTUATION),
            *token.span(),
            text[max(token.start() - 50, 0) : token.end() + 50],
        )
        for text_id, text in texts
        for token in re.finditer(r"\S+", text or "", re.ASCII)
        if (token[0].translate(PUNCTUATION).lower() or None) in TERMS
    ]
    matches_df = match_words(
        spark.createDataFrame(texts, "id int, text string"), "text", terms, margin=50
    )
    assert_same_rows(
        matches_df.select("id", "entity", "start_pos", "end_pos", "context"), expected
    )


def test_match_phrases_finds_terms_of_up_to_three_words(
    spark, texts, terms, either_size
):
    expected = set()
    for text_id, text in texts:
        words = re.findall(
            r"\S+", (text or "").lower().translate(PUNCTUATION), re.ASCII
        )
        ngrams = (
            words[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(words) - size + 1)
        )
        expected |= {
            (text_id, " ".join(ngram), len(ngram))
            for ngram in ngrams
            if " ".join(ngram) in TERMS
        }
    matches_df = match_phrases(
        spark.createDataFrame(texts, "id int, text string"), "text", terms
    )
    assert_same_rows(matches_df.select("id", "term_key", "word_count"), list(expected))


def test_complaint_yields_one_company_mention_regardless_of_text(spark, either_size):
    cases = [
        ("One", None),
        ("Two", ""),
        (" ", "word " * 300 + "Acme"),
        (None, "acme"),
        (None, None),
    ]
    complaints_df = make_input_df(
        spark,
        "complaints",
        [{"company": name, "complaint_text": text} for name, text in cases],
    )
    terms_df = spark.createDataFrame(
        [("acme", "COMPANY"), (" ", "BLANK")], "term_key string, entity_type string"
    )
    assert_same_rows(
        extract_complaint_mentions(complaints_df, terms_df).select(
            "msg_id", "source_type", "char_pos", "entity", "entity_type"
        ),
        [
            (1, "COMPLAINT", 0, "One", "FINANCIAL_INSTITUTION"),
            (2, "COMPLAINT", 0, "Two", "FINANCIAL_INSTITUTION"),
            (3, "COMPLAINT", 0, " ", "FINANCIAL_INSTITUTION"),
            (3, "COMPLAINT_TEXT", 1500, "Acme", "COMPANY"),
            (4, "COMPLAINT_TEXT", 0, "acme", "COMPANY"),
        ],
    )


def test_classify_matches_topics_and_falls_back_to_issue_type(spark):
    narratives = ["HIDDEN\n\tfees and being deFRAUDed", "hidden\xa0fee", "", None]
    complaints_df = make_input_df(
        spark,
        "complaints",
        [{"complaint_text": text, "issue_type": text and "own"} for text in narratives],
    )
    assert_same_rows(
        classify(complaints_df).select("msg_id", "topic", "is_fallback"),
        [
            (1, "fees", False),
            (1, "fraud", False),
            (2, "own", True),
            (3, "", True),
            (4, "", True),
        ],
    )
    custom_topics_df = classify(
        complaints_df, {"secrecy": TopicPattern("hid+en")}
    ).where("NOT is_fallback")
    assert_same_rows(
        custom_topics_df.select("msg_id", "topic"), [(1, "secrecy"), (2, "secrecy")]
    )


def test_prefix_completion_with_and_without_type_filter(spark):
    entries = [
        ("ab", "PEP", 1),
        ("AB", "VESSEL", 9),
        ("Abc", "PEP", None),
        ("Abd", "PEP", 1),
        ("a%", "ODD", 4),
    ]
    terms_df = dictionary.get_current_terms(
        make_input_df(
            spark,
            "watch_terms",
            [
                dict(zip(("term", "entity_type", "frequency"), entry))
                for entry in entries
            ],
        )
    )
    requests = [("aB", 0), ("a%", None), ("", 5), (None, 0), ("A", 5), ("A", 13)]
    lookups_df = make_input_df(
        spark,
        "term_lookups",
        [{"prefix_text": prefix, "type_code": code} for prefix, code in requests],
    )

    def collect_completions(complete_fn) -> list[tuple]:
        return collect_tuples(
            complete_fn(lookups_df, terms_df, limit=2)
            .orderBy("lookup_id", "rank_no")
            .select("lookup_id", "term")
        )

    assert collect_completions(dictionary.complete_prefixes) == [
        (1, "AB"),
        (1, "Abc"),
        (2, "a%"),
        (5, "AB"),
        (5, "a%"),
        (6, "AB"),
        (6, "a%"),
    ]
    assert collect_completions(dictionary.complete_typed_prefixes) == [
        (2, "a%"),
        (3, "Abc"),
        (3, "Abd"),
        (5, "Abc"),
        (5, "Abd"),
    ]
