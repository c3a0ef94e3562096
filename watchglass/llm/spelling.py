"""Find spelling variants (edit distance 1) using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Each word is encoded as a binary vector with a dimension for every "k-th occurrence of a letter". One edit
changes at most two dimensions. The dimensions are split into parts, and a word gets one signature for each
way of omitting as many parts as could differ, so words one edit apart always share a signature. An equi-join
on signature yields candidate pairs, which are then verified. After the word count, only the vocabulary is processed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    col,
    count_if,
    explode,
    expr,
    flatten,
    levenshtein,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from watchglass.functions.arrays import evaluate_once
from watchglass.llm.texts import sanitize_text
from watchglass.operators.graph import relabel
from watchglass.operators.skew import (
    estimate_shuffle_partitions,
    file_backed_lookup_join,
)
from watchglass.scratch import materialize, materialize_with, release

# The ASCII letters and the upper quarter of Latin-1.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# An insertion or deletion changes one dimension of a word's vector; a substitution changes two.
MAX_HAMMING = 2
# Span of the shorter word that may contain the edit: ``size`` letters, with ``before`` and ``after`` letters matching.
_GAP_SCHEMA = "struct<before: int, size: int, after: int>"


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that splits the dimensions into ``sections`` and each section into ``parts``.

    Signatures shared by more than ``crowd`` words are split repeatedly, which bounds the candidate pairs
    per word. These settings affect performance only, not the result.
    """

    sections: int = 1
    parts: int = 4
    crowd: int = 256

    def __post_init__(self) -> None:
        if (
            self.sections < 1
            or self.parts <= MAX_HAMMING // self.sections
            or self.crowd < 1
        ):
            raise ValueError(
                "a section needs more parts than can differ, and a crowd at least one word"
            )

    def choices(self) -> list[tuple[int, ...]]:
        """Return each signature's part indices. Some section has at most ``MAX_HAMMING // sections`` differences."""
        n_matching = self.parts - MAX_HAMMING // self.sections
        sections = (
            range(i * self.parts, (i + 1) * self.parts) for i in range(self.sections)
        )
        return [
            subset
            for section in sections
            for subset in combinations(section, n_matching)
        ]

    def signatures(self, dimensions: Column) -> Column:
        n_parts = self.sections * self.parts

        def hash_part(part: Column) -> Column:
            return _xor(
                F.filter(
                    dimensions, lambda dimension: pmod(dimension, lit(n_parts)) == part
                )
            )

        def build_signatures(part_hashes: Column) -> Column:
            subsets = enumerate(self.choices())
            return array(
                *(
                    xxhash64(lit(i), *(part_hashes[part] for part in parts))
                    for i, parts in subsets
                )
            )

        return evaluate_once(
            transform(lit(list(range(n_parts))), hash_part), build_signatures
        )


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are not truncated; null and empty texts produce no rows. Other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    word = col("word")
    is_ascii = F.length(word) == octet_length(word)
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower(word)).otherwise(translated)
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` from a table with one row per ``word`` occurrence.

    A word is included if it has at least ``min_length`` code points and ``n`` >= ``min_count`` occurrences.
    Nulls are dropped and duplicate rows are all counted. ``n_near`` counts its neighbours: words that differ
    by one inserted, deleted or substituted code point. Its canonical ``form`` is the most frequent neighbour
    (ties broken by sort order), provided that neighbour is at least ``min_ratio`` times as frequent.
    Following forms transitively gives the ``root``, the grouping key for variants. Words are compared in
    full regardless of length. Other columns are ignored, and empty input produces no rows.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    counts = (
        occurrences.where(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(counts.where(col("n") >= min_count))
    pairs = find_one_edit_pairs(words, scheme)
    symmetric_pairs = pairs.select("word", "other", "other_n").union(
        pairs.select("other", "word", "n")
    )
    top_neighbour = F.min(struct(-col("other_n"), "other", "other_n")).alias(
        "favourite"
    )
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), top_neighbour
    )
    form = when(col("favourite.other_n") >= min_ratio * col("n"), col("favourite"))
    word_forms = materialize(
        words.join(neighbour_stats, "word", "left")
        .select(
            "word",
            form["other"].alias("form"),
            "n",
            "n_near",
            form["other_n"].alias("form_n"),
        )
        .fillna(0, ["n_near"])
    )
    release(words, pairs)
    with_roots = relabel(
        word_forms.withColumn("root", col("word")), "root", _resolve_roots(word_forms)
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_pairs(words: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Materialize the unique ``(word, n, other, other_n)`` pairs at edit distance 1, given distinct ``(word, n)``."""
    n_partitions = estimate_shuffle_partitions(words)
    dimensions = col("dimensions")
    # XOR-fold the vector to 64 bits. Folding never increases Hamming distance, so it is a cheap prefilter.
    fingerprint = _xor(
        expr("transform(dimensions, dimension -> shiftleft(1L, int(dimension >>> 58)))")
    )
    signatures = materialize(
        words.repartition(n_partitions, "word")
        .withColumn("dimensions", _dimension_hashes(col("word")))
        .select(
            "word",
            "n",
            fingerprint.alias("folded"),
            scheme.signatures(dimensions).alias("keys"),
        )
    )
    entries = signatures.select(
        "word",
        "n",
        "folded",
        explode("keys").alias("key"),
        lit(None).cast(_GAP_SCHEMA).alias("gap"),
    )
    materialized, pair_dfs = [signatures], []
    while True:
        key_counts = (
            entries.where(col("gap").isNull() | (col("gap.size") > 1))
            .groupBy("key")
            .count()
        )
        hot_keys, n_hot_keys = materialize_with(
            key_counts.where(col("count") > scheme.crowd).select("key"), F.count("*")
        )
        materialized.append(hot_keys)
        pair_dfs.append(
            _verified(
                file_backed_lookup_join(entries, hot_keys, ["key"], "anti").repartition(
                    n_partitions, "key"
                )
            )
        )
        if not n_hot_keys:
            break
        materialized.append(
            materialize(file_backed_lookup_join(entries, hot_keys, ["key"], "semi"))
        )
        entries = _split_hot_signatures(materialized[-1])
    pairs = materialize(reduce(DataFrame.union, pair_dfs).distinct())
    release(*materialized)
    return pairs


def _dimension_hashes(word: Column) -> Column:
    """Hash each dimension that is set in the word's vector. The hash also assigns the dimension to a part."""

    def hash_occurrences(letter: Column) -> Column:
        count = F.length(word) - F.length(replace(word, letter))
        return transform(sequence(lit(1), count), lambda k: xxhash64(letter, k))

    return flatten(transform(array_distinct(split(word, "")), hash_occurrences))


def _xor(values: Column) -> Column:
    return aggregate(
        values, lit(0).cast("long"), lambda acc, value: acc.bitwiseXOR(value)
    )


def _split_hot_signatures(hot_entries: DataFrame) -> DataFrame:
    """Split hot keys by rehashing each signature with one half of the gap and the letters outside that half.

    The initial gap spans the entire shorter word, which has this word's length or is one letter shorter.
    """

    def make_gap(before: Column, size: Column, after: Column) -> Column:
        return struct(before.alias("before"), size.alias("size"), after.alias("after"))

    zero, length = lit(0), F.length("word")
    initial_gaps = array(make_gap(zero, length, zero), make_gap(zero, length - 1, zero))
    before, size, after = (col("gap")[name] for name in ("before", "size", "after"))
    half = shiftright(size, 1)
    halves = array(
        make_gap(before, half, after + size - half),
        make_gap(before + half, size - half, after),
    )
    return (
        hot_entries.withColumn(
            "gap",
            explode(when(col("gap").isNull(), initial_gaps).otherwise(array("gap"))),
        )
        .withColumn("gap", explode(halves))
        .withColumn(
            "key",
            xxhash64("key", "gap", F.left("word", before), F.right("word", after)),
        )
    )


def _verified(entries: DataFrame) -> DataFrame:
    length = F.length("word")
    is_shorter = col("gap").isNull() | (
        col("gap.before") + col("gap.size") + col("gap.after") == length
    )
    left = entries.where(is_shorter).drop("gap")
    right = entries.selectExpr(
        "key", "word AS other", "n AS other_n", "folded AS other_folded"
    )
    within_hamming = (
        bit_count(col("folded").bitwiseXOR(col("other_folded"))) <= MAX_HAMMING
    )
    is_ordered = (length < F.length("other")) | (
        (length == F.length("other")) & (col("word") < col("other"))
    )
    # Spark underestimates the size of exploded data, so force a sort-merge join to prevent a broadcast.
    candidates = left.join(right.hint("merge"), "key").where(
        within_hamming & is_ordered
    )
    return candidates.where(levenshtein("word", "other", 1) == 1).select(
        "word", "n", "other", "other_n"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return materialized ``(node, root)`` rows for the words that have a form, using pointer jumping."""
    pointers, n_changed = materialize_with(
        word_forms.selectExpr("word AS node", "form AS root").dropna(), F.count("*")
    )
    while n_changed:
        relabelled = relabel(
            pointers.select("node", "root", col("root").alias("passed")),
            "root",
            pointers,
        )
        next_pointers, n_changed = materialize_with(
            relabelled, count_if(col("root") != col("passed"))
        )
        release(pointers)
        pointers = next_pointers
    return pointers
