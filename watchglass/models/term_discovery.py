"""Discover candidate dictionary terms from the contexts in which known terms appear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from watchglass.functions.arrays import prevent_inlining
from watchglass.functions.grades import round_score
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize

_WORD_PATTERN = r"\p{Lu}(?:[\p{L}\p{M}]++|'(?!s\b)(?=\p{L}))++"
_NAME_PATTERN = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}]){_WORD_PATTERN}(?:[\s\h]++(?:of )?{_WORD_PATTERN})*+"
# Pseudocount of unknown names added to every context to down-weight rare contexts.
_PRIOR_OCCURRENCES = 2


def propose_terms(
    texts: DataFrame, terms: DataFrame, min_strength: float = 0.3
) -> DataFrame:
    """Find names in the ``text`` column that are not in the dictionary but share contexts with its terms.

    A name is a run of capitalised words; its contexts are the two words before it and the two after.
    A context's precision is the fraction of its names that are known terms. ``score`` is the geometric
    mean of a name's mean left and right precision, so a word capitalised only because it starts a sentence
    scores near zero. ``strength`` is the score relative to the mean precision around known terms.
    """
    counts = (
        _extract_name_contexts(texts)
        .groupBy("term_key", "side", "context")
        .agg(F.count("*").alias("uses"), F.max("term").alias("term"))
    )
    known_terms = terms.select("term_key", lit(1).alias("known"))
    labelled_counts = materialize(
        lookup_join(counts, known_terms, ["term_key"], "left").fillna(0, ["known"])
    )
    known_uses = F.sum(col("uses") * col("known"))
    context_stats = labelled_counts.groupBy("context").agg(
        known_uses.alias("known_uses"),
        (known_uses / (F.sum("uses") + _PRIOR_OCCURRENCES)).alias("precision"),
    )
    baseline_precision = context_stats.select(
        _weighted_mean_precision(col("known_uses"))
    ).scalar()
    left_precision, right_precision = (
        _weighted_mean_precision(when(col("side") == side, col("uses")))
        for side in range(2)
    )
    return (
        lookup_join(
            labelled_counts.where(col("known") == 0), context_stats, ["context"]
        )
        .groupBy("term_key")
        .agg(
            F.max("term").alias("term"),
            (F.sum("uses") / 2).cast("long").alias("occurrences"),
            count_if(col("known_uses") > 0).alias("supporting_contexts"),
            F.max(struct("precision", "context"))["context"].alias("best_context"),
            round_score(sqrt(left_precision * right_precision)).alias("score"),
        )
        .withColumn("strength", round_score(try_divide("score", baseline_precision)))
        .where(col("strength") >= min_strength)
    )


def _extract_name_contexts(texts: DataFrame) -> DataFrame:
    """Return a left and a right context row per name occurrence. Splitting on names gives the surrounding text."""
    occurrences = arrays_zip(
        col("gaps").alias("before"),
        regexp_extract_all("text", lit(_NAME_PATTERN), 0).alias("name"),
        F.slice("gaps", 2, size("gaps")).alias("after"),
    )

    def extract_context(column: str, count: int) -> Column:
        normalized = regexp_replace(
            regexp_replace(lower(column), r"\d+", "0"), r"(?:\A's\b|[^\p{L}0])++", " "
        )
        return substring_index(trim(normalized), " ", count)

    contexts = array(
        concat(extract_context("before", -2), lit(" _")),
        concat(lit("_ "), extract_context("after", 2)),
    )
    return (
        texts.withColumn("gaps", prevent_inlining(split("text", _NAME_PATTERN)))
        .where(size("gaps") > 1)
        .select(inline(occurrences))
        .where(col("name").isNotNull())
        .withColumn("term", regexp_replace("name", r"[\s\h]+", " "))
        .select(
            "term",
            lower("term").alias("term_key"),
            posexplode(contexts).alias("side", "context"),
        )
    )


def _weighted_mean_precision(weight: Column) -> Column:
    return try_divide(F.sum(col("precision") * weight), F.sum(weight))
