"""Match dictionary terms in free text by joining tokens to terms."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    call_function,
    char_length,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from watchglass.functions.arrays import evaluate_once, prevent_inlining
from watchglass.functions.text import excerpt, null_to_empty, strip_punctuation, words
from watchglass.operators.skew import (
    apply_bloom_filter,
    can_broadcast,
    lookup_join,
    materialize_if_large,
    file_backed_lookup_join,
)
from watchglass.scratch import materialize

PASSAGE_LENGTH = 400
MAX_PHRASE_WORDS = 3
# Sentinel token for the whole text. Words never contain a space, so it cannot collide with one.
WHOLE_TEXT = " "


def match_words(
    texts: DataFrame,
    text: str,
    terms: DataFrame,
    margin: int = 0,
    mark_texts: bool = False,
) -> DataFrame:
    """Return a row for each word in column ``text`` that matches a ``term_key``, ignoring case and punctuation.

    Each row keeps the other columns of ``texts`` and ``terms``, and adds the matched word (``entity``), its
    offsets in the original text (``start_pos``, ``end_pos``) and a ``context`` that extends ``margin``
    characters on each side. With ``mark_texts``, every text, even a null one, also produces a sentinel
    row whose ``entity`` is ``WHOLE_TEXT`` and whose offsets are meaningless. Supports streaming.
    """
    passthrough_cols = [name for name in texts.columns if name != text]
    # Most terms are multi-word names that cannot match a single token, so drop them before any broadcast or shuffle.
    terms = terms.where(~col("term_key").contains(" "))
    tokens = split(strip_punctuation("spaced"), " ")
    if mark_texts:
        sentinel = terms.sparkSession.range(1, numPartitions=1).select(
            lit(WHOLE_TEXT).alias("term_key")
        )
        terms = terms.unionByName(sentinel, allowMissingColumns=True)
        tokens = when(
            col("passage_pos") == 0, array_append(tokens, WHOLE_TEXT)
        ).otherwise(tokens)
    candidates = (
        texts.select(
            *passthrough_cols, inline(_split_passages(null_to_empty(text), margin))
        )
        .withColumn("spaced", regexp_replace("passage", r"[\t-\r]", " "))
        .select("*", posexplode(tokens).alias("word_no", "entity"))
        .where(col("entity") != "")
        .withColumn("term_key", lower("entity"))
    )
    terms = materialize_if_large(terms)
    if can_broadcast(terms):
        return _locate_matches(
            lookup_join(candidates, terms, ["term_key"]), margin
        ).drop("term_key")
    return _join_candidates(
        _locate_matches(apply_bloom_filter(candidates, terms, "term_key"), margin),
        terms,
    ).drop("term_key")


def _join_candidates(candidates: DataFrame, terms: DataFrame) -> DataFrame:
    """Shuffle-join Bloom-filtered candidates to ``terms``.

    Batch input is materialised first so that hot key detection does not rescan the text.
    """
    return file_backed_lookup_join(
        candidates if candidates.isStreaming else materialize(candidates),
        terms,
        ["term_key"],
    )


def _split_passages(text: Column, margin: int) -> Column:
    """Split text into passages at word boundaries, so that the cost per match does not grow with text length."""

    def build_passages(chunks: Column, lengths: Column) -> Column:
        return transform(
            chunks,
            lambda chunk, i: _passage_struct(
                aggregate(F.slice(lengths, 1, i), lit(0), lambda acc, x: acc + x),
                right(null_to_empty(get(chunks, i - 1)), lit(margin)),
                chunk,
                left(null_to_empty(get(chunks, i + 1)), lit(margin)),
            ),
        )

    split_text = regexp_extract_all(
        text, lit(rf"(?s).{{1,{max(PASSAGE_LENGTH, margin)}}}\S*\s?"), 0
    )
    passages = evaluate_once(
        split_text,
        lambda chunks: evaluate_once(
            transform(chunks, char_length),
            lambda lengths: build_passages(chunks, lengths),
        ),
    )
    single_passage = array(_passage_struct(lit(0), lit(""), text, lit("")))
    return when(octet_length(text) <= PASSAGE_LENGTH, single_passage).otherwise(
        passages
    )


def _passage_struct(
    position: Column, left_context: Column, passage: Column, right_context: Column
) -> Column:
    return struct(
        position.alias("passage_pos"),
        left_context.alias("lead_in"),
        passage.alias("passage"),
        right_context.alias("lead_out"),
    )


def _locate_matches(matches: DataFrame, margin: int) -> DataFrame:
    def get_prefix_length(word_count: Column) -> Column:
        return length(
            call_function("substring_index", col("spaced"), lit(" "), word_count)
        )

    word_index = col("word_no")
    context_offset = length("lead_in")
    start = when(word_index > 0, get_prefix_length(word_index) + 1).otherwise(0)
    end = get_prefix_length(word_index + 1)
    return matches.withColumns(
        {
            "start_pos": col("passage_pos") + start,
            "end_pos": col("passage_pos") + end,
            "context": excerpt(
                concat("lead_in", "passage", "lead_out"),
                context_offset + start,
                context_offset + end,
                margin,
            ),
        }
    ).drop("passage_pos", "lead_in", "passage", "lead_out", "spaced", "word_no")


def match_phrases(
    texts: DataFrame, text: str, terms: DataFrame, max_words: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Return the distinct terms that match an n-gram of up to ``max_words`` words in each text.

    The other columns of ``texts`` must uniquely identify a text. Each output row contains those columns,
    the term's columns and ``word_count``.
    """
    key_cols = [name for name in texts.columns if name != text]
    next_words = {
        f"word_{offset}": get("words", col("word_no") + offset)
        for offset in range(1, max_words)
    }
    tokens = (
        texts.select(*key_cols, prevent_inlining(words(text)).alias("words"))
        .select("*", posexplode("words").alias("word_no", "word"))
        .withColumns(next_words)
        .drop("words")
    )
    ngrams = accumulate(
        next_words, lambda acc, word: concat(acc, lit(" "), word), initial=col("word")
    )

    def explode_ngrams(start_tokens: DataFrame) -> DataFrame:
        exploded = start_tokens.select(*key_cols, posexplode(array(*ngrams)))
        return exploded.select(
            *key_cols,
            col("col").alias("term_key"),
            (col("pos") + 1).alias("word_count"),
        )

    # Few tokens are the first word of a term, so filter to those before building n-grams.
    terms = materialize_if_large(terms)
    first_words = terms.select(substring_index("term_key", " ", 1).alias("word"))
    if can_broadcast(terms):
        candidates = explode_ngrams(
            tokens.join(broadcast(first_words), "word", "left_semi")
        )
        return lookup_join(candidates, terms, ["term_key"]).distinct()
    candidates = apply_bloom_filter(
        explode_ngrams(apply_bloom_filter(tokens, first_words, "word")),
        terms,
        "term_key",
    )
    return _join_candidates(candidates, terms).distinct()
