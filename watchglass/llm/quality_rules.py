"""Quality rules based on distribution divergence, using only built-in SQL functions.

Each document is profiled with two histograms: character classes and the common words of its language.
Both are compared with the language's reference by Jensen-Shannon distance. The references come from the
corpus itself, so no word list is required. The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    find_in_set,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from watchglass.functions.arrays import evaluate_once
from watchglass.llm.texts import sanitize_text
from watchglass.operators.ordering import top_per_key
from watchglass.operators.skew import file_backed_lookup_join
from watchglass.scratch import materialize

# Character histogram bins. An extra final bin counts all other characters.
CHARACTER_CLASSES = {
    "lower": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"\s",
    "upper": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "symbol": r"[#*$%&|<>]",
    "exclamation": r"[!?]",
    "punctuation": r"\p{P}",
}
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW_WORDS = 3
_HISTOGRAM_COLUMNS = ("classes", "common")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the two distances, which range from 0 to 1.

    A language's common words are the top ``common_words`` by document frequency among words of at most
    ``common_word_length`` characters. Three guards protect against small samples: a reference requires
    ``min_documents``, the common-word check requires ``min_words_to_compare`` words, and each distance
    threshold is raised by the divergence expected from sampling noise at the histogram's sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.3
    common_words: int = 32
    common_word_length: int = 6
    min_documents: int = 10
    min_words_to_compare: int = 100


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, distances and the filter result for every ``(doc_id, text, lang)`` row, including duplicates.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code points,
    ``n_symbols`` the characters in the symbol class, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in three-word windows that occur more than once.
    ``base_failed`` flags texts that are too short or too repetitive. ``reason`` names the first failed
    rule, and ``kept`` is true if none failed; a text exactly at a threshold passes.

    ``class_distance`` and ``word_distance`` are null when a small-sample guard skips the check. Texts without
    a lang have no common words and share one character reference distribution. Null text is treated
    as empty, and texts are never truncated. A null doc_id stays null, other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", coalesce("lang", lit("")).alias("lang"), sanitize_text()
    )
    with_vocabulary = file_backed_lookup_join(
        texts, materialize(common_words(texts, rules)), ["lang"], "left"
    )
    profiles = materialize(_build_text_profiles(with_vocabulary, rules))
    with_references = file_backed_lookup_join(
        profiles,
        materialize(_build_reference_distributions(profiles, rules)),
        ["lang"],
        "left",
    )

    def reference_distance(histogram: str, min_words: int) -> Column:
        return when(
            col("n_words") >= max(min_words, 1),
            js_distance(col(histogram), col(f"usual_{histogram}")),
        )

    def exceeds_threshold(
        distance_col: str, threshold: float, histogram: str
    ) -> Column:
        sampling_noise = (size(histogram) - 1) / (
            8 * math.log(2) * greatest(_total(col(histogram)), lit(1))
        )
        return col(distance_col) > sqrt(threshold**2 + sampling_noise)

    violations = {
        "too short": col("n_words") < rules.min_words,
        "repetitive": col("base_failed"),
        "character classes": exceeds_threshold(
            "class_distance", rules.max_class_distance, "classes"
        ),
        "common words": exceeds_threshold(
            "word_distance", rules.max_word_distance, "common"
        ),
    }
    distances = {
        "class_distance": reference_distance("classes", rules.min_words),
        "word_distance": reference_distance("common", rules.min_words_to_compare),
    }
    return (
        with_references.withColumns(distances)
        .withColumn(
            "reason",
            coalesce(
                *(
                    when(is_violated, reason)
                    for reason, is_violated in violations.items()
                )
            ),
        )
        .select(
            "doc_id",
            *BASE_COUNTS,
            "base_failed",
            col("reason").isNull().alias("kept"),
            "reason",
            *distances,
        )
    )


def common_words(texts: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``vocabulary`` and its string form ``listed`` per ``lang``, ranked by document frequency, then by word."""
    short_words = regexp_extract_all(
        "text", lit(rf"(?<!\S)\S{{1,{rules.common_word_length}}}+(?!\S)"), 0
    )
    doc_words = texts.where(col("lang") != "").select(
        "lang", explode(array_distinct(short_words)).alias("word")
    )
    doc_frequencies = doc_words.groupBy("lang", "word").count()
    ranked = top_per_key(
        doc_frequencies, ["lang"], [desc("count"), "word"], rules.common_words
    )
    vocabularies = ranked.groupBy("lang").agg(
        _collect_sorted("rank_no", "word").alias("vocabulary")
    )
    return vocabularies.withColumn(
        "listed", array_join(transform("vocabulary", _encode_list_entry), ",")
    )


def js_distance(counts: Column, reference: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a non-empty histogram and a reference distribution."""

    def divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        return sum(kl_terms) / 2

    js_divergence = aggregate(
        zip_with(_normalize_counts(counts), reference, divergence),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return sqrt(F.abs(js_divergence))


def _build_text_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the base counts and both histograms for each text."""
    # Strip each class from the previous step's remainder, so only the first regex scans the full text.
    df = texts.withColumns({"rest": col("text"), "left_0": length("text")})
    for i, pattern in enumerate(CHARACTER_CLASSES.values(), 1):
        df = df.withColumn("rest", regexp_replace("rest", f"{pattern}++", ""))
        df = df.withColumn(f"left_{i}", length("rest"))
    remaining = [col(f"left_{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    class_counts = {
        name: before - after
        for name, before, after in zip(CHARACTER_CLASSES, remaining, remaining[1:])
    }

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    df = (
        df.withColumns({"words": _tokenize(), "lines": lines})
        .withColumn(
            "place_bits",
            expr("coalesce(shiftleft(1L, length(bin(size(words)))) - 1, 0)"),
        )
        .withColumn("bins", _word_bins(col("words"), col("listed"), rules))
        .withColumn("windows", _window_keys(col("words"), col("place_bits")))
    )
    counts = [
        size("words"),
        remaining[0] - class_counts["space"],
        class_counts["symbol"],
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("words"), col("windows"), col("place_bits")),
    ]
    profiles = df.select(
        "doc_id",
        "lang",
        *(count.cast("long").alias(name) for name, count in zip(BASE_COUNTS, counts)),
        array(*class_counts.values(), remaining[-1]).alias("classes"),
        _word_histogram(col("words"), col("bins"), col("vocabulary"), rules).alias(
            "common"
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Average the normalized histograms of the texts that pass the base rules, per language.

    Profiles are deduplicated and weighted equally, so long or heavily duplicated texts cannot skew the reference.
    """
    passing = (
        profiles.where(~col("base_failed") & (col("n_words") > 0))
        .select("lang", *_HISTOGRAM_COLUMNS)
        .distinct()
    )
    zipped = arrays_zip(
        *(
            coalesce(_normalize_counts(col(name)), array()).alias(name)
            for name in _HISTOGRAM_COLUMNS
        )
    )
    bins = (
        passing.select("lang", posexplode(zipped).alias("bin", "shares"))
        .groupBy("lang", "bin")
        .agg(
            F.count("*").alias("documents"),
            *(avg(f"shares.{name}").alias(name) for name in _HISTOGRAM_COLUMNS),
        )
    )
    reference_cols = (
        array_compact(_collect_sorted("bin", name)).alias(f"usual_{name}")
        for name in _HISTOGRAM_COLUMNS
    )
    return (
        bins.where(col("documents") >= rules.min_documents)
        .groupBy("lang")
        .agg(*reference_cols)
    )


def _tokenize() -> Column:
    return regexp_extract_all("text", lit(r"\S++"), 0)


def _window_keys(words: Column, position_mask: Column) -> Column:
    """Return sorted window keys (hash in the high bits, position in the low). Integers sort much faster than strings."""

    def build_key(word: Column, i: Column) -> Column:
        window_hash = xxhash64(
            word, *(words[i + offset] for offset in range(1, WINDOW_WORDS))
        )
        return window_hash.bitwiseAND(bitwise_not(position_mask)).bitwiseOR(i)

    return sort_array(
        transform(
            F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0))),
            build_key,
        )
    )


def _count_repeated_words(words: Column, keys: Column, position_mask: Column) -> Column:
    """Count words in repeated windows. Equal hashes sort together and are verified word by word to rule out collisions."""

    def get_position(key: Column) -> Column:
        return key.bitwiseAND(position_mask).cast("int")

    def same_hash(key: Column, other: Column) -> Column:
        return key.bitwiseXOR(other).bitwiseOR(position_mask) == position_mask

    def same_words(key: Column, other: Column) -> Column:
        matches = (
            words[get_position(key) + offset] == words[get_position(other) + offset]
            for offset in range(WINDOW_WORDS)
        )
        return reduce(and_, matches, same_hash(key, other))

    def find_repeated_starts(candidates: Column) -> Column:
        def has_duplicate(key: Column, i: Column) -> Column:
            any_match = exists(
                candidates, lambda other: (other != key) & same_words(key, other)
            )
            return (
                same_words(key, get(candidates, i - 1))
                | same_words(key, get(candidates, i + 1))
                | any_match
            )

        return sort_array(
            transform(
                F.filter(candidates, has_duplicate), lambda key: get_position(key)
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return _total(increments)

    next_keys = F.slice(keys, 2, size(keys))
    match_indices = array_remove(
        transform(
            next_keys, lambda key, i: when(same_hash(key, keys[i]), i).otherwise(-1)
        ),
        -1,
    )
    candidates = array_distinct(
        flatten(transform(match_indices, lambda i: array(keys[i], keys[i + 1])))
    )
    return evaluate_once(
        evaluate_once(candidates, find_repeated_starts), count_covered_words
    )


def _word_bins(words: Column, vocabulary_csv: Column, rules: QualityRules) -> Column:
    """Return the 1-based index of each word found in a vocabulary encoded with :func:`_encode_list_entry`."""

    def lookup_bin(word: Column) -> Column:
        is_short = length(word) <= rules.common_word_length
        return when(
            is_short, find_in_set(_encode_list_entry(word), vocabulary_csv)
        ).otherwise(0)

    return array_remove(transform(words, lookup_bin), 0)


def _encode_list_entry(word: Column) -> Column:
    """Encode a word for a comma-separated list, which is much faster to search than an array.

    Commas become spaces, which is unambiguous because words never contain spaces.
    """
    return replace(word, lit(","), lit(" "))


def _word_histogram(
    words: Column, bins: Column, vocabulary: Column, rules: QualityRules
) -> Column:
    """Count each vocabulary word, with a final bin for out-of-vocabulary words."""
    # Unrolled because Spark does not generate code for expressions inside a lambda.
    counts = array(
        *(
            size(bins) - size(array_remove(bins, i + 1))
            for i in range(rules.common_words)
        )
    )
    return array_append(
        F.slice(counts, 1, array_size(vocabulary)), size(words) - size(bins)
    )


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _normalize_counts(counts: Column) -> Column:
    return evaluate_once(
        _total(counts), lambda total: transform(counts, lambda count: count / total)
    )


def _collect_sorted(order: str, value: str) -> Column:
    return sort_array(collect_list(struct(order, value)))[value]
