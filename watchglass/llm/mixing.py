"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

The integer part of a source's sampling rate gives the guaranteed copies: at a rate of 2.3, every document
is included twice. The remaining 0.3 is a fixed-size sample with unequal inclusion probabilities, stratified
by document length so that the word count, not just the row count, meets the target. The result is one
cutoff per stratum, which can be applied to each document without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from watchglass.functions.arrays import prevent_inlining
from watchglass.operators.ordering import ordered_scan, row_count
from watchglass.operators.skew import file_backed_lookup_join
from watchglass.scratch import materialize, release

# Two strata per doubling keep document lengths in a stratum within a factor of 1.42 of each other.
STRATA_PER_DOUBLING = 2
_STRATUM_KEY = ["source_key", "length_class"]
_PLAN_SCHEMA = (
    "source_key struct<source string>, length_class long, source_size long, target double,"
    " certain int, sample_rows long, fraction double, mean_size double"
)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, size)``. Size is the number of words split on ASCII whitespace, or 0 for null text."""
    return materialize(docs.select("doc_id", "source", _size()))


def cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    sources = sizes.select("source", col("source").isNull().alias("is_null")).distinct()
    ranked = (
        ordered_scan(sources, [], ["is_null", "source"])
        .before(earlier=row_count())
        .rows()
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("earlier") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return ``(source, source_size, target)``, allocating ``share`` of the total word count by weight.

    Each target is capped at ``max_copies`` times the source size. Any excess is redistributed by weight
    among the other sources until no cap is exceeded. Sources without a weight get a target of 0.
    """
    source_sizes = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").fillna(0.0, ["weight"])
    )

    max_target = (col("source_size") * max_copies).cast("double")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_target
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(weight * words_per_weight, max_target).alias("target")
            return sources.select("source_key.source", "source_size", target)
        words_per_weight = next_words_per_weight


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with each stratum's guaranteed copies (``certain``) and last sampled rank (``cutoff``).

    Sampling is deterministic given doc_id and ``seed``. Null is treated as a regular source. Texts with
    no words get no copies, and texts are never truncated. Rank ties are broken by the smaller doc_id.
    Rows with the same doc_id (including null) and size are sampled together. Other columns do not
    affect sampling, and empty input returns no rows.
    """

    strata: DataFrame
    seed: int

    def decisions(self, sizes: DataFrame) -> DataFrame:
        """Return the number of ``copies`` to include for each row of :func:`document_sizes`.

        ``source_size`` and ``target`` come from :func:`source_targets`. ``inclusion`` is the probability
        of sampling one extra copy of the document beyond the guaranteed ones.
        """
        with_copies = self._with_copies(sizes.select("doc_id", "source", "size"))
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, emitting each row of ``docs`` once per planned copy with all its columns."""
        with_copies = self._with_copies(
            docs.select("doc_id", "source", struct("*").alias("doc"), _size())
        )
        return with_copies.select(
            "doc", explode(array_repeat(lit(0), "copies"))
        ).select("doc.*")

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        is_sampled = (col("rank") <= col("cutoff")).eqNullSafe(True)
        return _with_sampling_rank(sizes, self.strata, self.seed).withColumn(
            "copies", col("certain") + is_sampled.cast("int")
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Build a plan that meets :func:`source_targets`, given :func:`document_sizes` and ``(source, weight)`` rows."""
    size = col("size")
    strata = (
        _assign_strata(sizes)
        .groupBy(*_STRATUM_KEY)
        .agg(
            count("*").alias("rows"),
            F.sum(size).alias("words"),
            F.sum(size.cast("double") * size).alias("squares"),
        )
    )
    targets = source_targets(sizes, weights, share, max_copies).select(
        _source_key(), "source_size", "target"
    )
    plans = materialize(
        strata.join(targets, "source_key")
        .groupBy("source_key")
        .applyInArrow(_plan_strata, _PLAN_SCHEMA)
    )

    ranks = _with_sampling_rank(
        sizes.select("doc_id", "source", "size"), plans, seed
    ).select(*_STRATUM_KEY, "rank", "sample_rows")
    ranks = materialize(ranks.where("sample_rows > 0"))
    ordered_ranks = (
        ordered_scan(ranks, _STRATUM_KEY, ["rank"]).before(ahead=row_count()).rows()
    )
    cutoffs = ordered_ranks.where("ahead = sample_rows - 1").select(
        *_STRATUM_KEY, col("rank").alias("cutoff")
    )
    mix_plan = MixPlan(materialize(plans.join(cutoffs, _STRATUM_KEY, "left")), seed)
    release(plans, ranks)
    return mix_plan


def _with_sampling_rank(sizes: DataFrame, strata: DataFrame, seed: int) -> DataFrame:
    """Join the stratum plans and add a ``rank`` that sorts first by the ratio of random odds to inclusion odds."""
    # Inclusion probabilities increase with length (proportionally when small) and sum to the sample size.
    fraction = col("fraction")
    inclusion_prob = fraction + fraction * (1 - fraction) * (
        col("size") / col("mean_size") - 1
    )
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    odds_ratio = try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    ).alias("odds")
    with_plan = file_backed_lookup_join(_assign_strata(sizes), strata, _STRATUM_KEY)
    return with_plan.withColumns(
        {"inclusion": inclusion_prob, "rank": struct(odds_ratio, "doc_id", "size")}
    )


def _size() -> Column:
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return prevent_inlining(coalesce(word_count, lit(0)).cast("long")).alias("size")


def _assign_strata(sizes: DataFrame) -> DataFrame:
    length_class = when(
        col("size") > 0, floor(log2("size") * STRATA_PER_DOUBLING)
    ).otherwise(-1)
    return sizes.withColumns(
        {"source_key": _source_key(), "length_class": length_class}
    )


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct("source").alias("source_key")


def _plan_strata(strata: pa.Table) -> pa.Table:
    """Compute the sample size for each stratum of one source (fewer than 130 strata for 64-bit sizes).

    Strata are processed in descending document length, so shorter documents compensate for rounding error.
    """
    strata = strata.sort_by([("length_class", "descending")])
    source_size = strata["source_size"][0].as_py()
    target = strata["target"][0].as_py()
    guaranteed_copies, residual_rate = divmod(target / max(source_size, 1), 1)
    row_counts, word_counts, sum_squares = (
        strata[name].to_numpy() for name in ("rows", "words", "squares")
    )
    mean_size = np.maximum(word_counts / row_counts, 1)
    sample_rows = np.zeros(len(strata), np.int64)
    word_deficit = 0.0
    for i in np.flatnonzero(word_counts):
        # Extra words gained by favoring the stratum's longer documents, relative to uniform sampling.
        length_bias = sum_squares[i] / mean_size[i] - word_counts[i]
        word_deficit += residual_rate * word_counts[i]
        sample_rows[i] = np.clip(
            round(
                (word_deficit - residual_rate * (1 - residual_rate) * length_bias)
                / mean_size[i]
            ),
            0,
            row_counts[i],
        )
        fraction = sample_rows[i] / row_counts[i]
        word_deficit -= (
            fraction * word_counts[i] + fraction * (1 - fraction) * length_bias
        )
    plan = {
        "certain": np.where(word_counts > 0, guaranteed_copies, 0).astype(np.int32),
        "sample_rows": sample_rows,
        "fraction": sample_rows / row_counts,
        "mean_size": mean_size,
    }
    return pa.table(
        {
            name: strata[name]
            for name in ("source_key", "length_class", "source_size", "target")
        }
        | plan
    )
