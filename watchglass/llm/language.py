"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree with static counts. A text is assigned to the language whose
tree encodes it in the fewest bits. Code lengths follow PPM with escape method C and exclusion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    median,
    octet_length,
    sqrt,
    xxhash64,
)

from watchglass.llm.texts import byte_view, iter_chunks, sanitize_text
from watchglass.operators.skew import bloom_deduplicate
from watchglass.scratch import materialize, release

UNDETERMINED = "und"
# A context and its next byte must fit in one signed 64-bit integer.
MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
START_PADDING_BYTE = 0xFF
# Margin for random variation: an n-byte text may exceed its language's limit by this many bits times sqrt(n).
UNIFORM_BITS_PER_BYTE = 8
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth of a context tree and their outgoing edges, stored as sorted keys."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    bits: np.ndarray


class ContextTree:
    """PPM context tree for one language, with contexts of 0 to ``order`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            edges, edge_idx = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            contexts, context_idx = np.unique(edges >> 8, return_inverse=True)
            edge_counts = np.bincount(edge_idx, counts)
            escape_counts = np.bincount(context_idx)
            totals = np.bincount(context_idx, edge_counts) + escape_counts
            # An escape excludes the bytes seen in this context, so renormalise the shorter context over the rest.
            excluded_mass = np.bincount(context_idx, np.exp2(-self.code_lengths(edges)))
            escape_bits = -np.log2(escape_counts / totals / (1 - excluded_mass))
            self.levels.append(
                _TreeLevel(
                    contexts,
                    escape_bits,
                    edges,
                    -np.log2(edge_counts / totals[context_idx]),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, backing off from the longest known context."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            keys = _last_bytes(ngrams[pending_idx], depth + 1)
            edge_idx, has_edge = _search_sorted_keys(level.grams, keys)
            bits[pending_idx[has_edge]] += level.bits[edge_idx[has_edge]]
            pending_idx = pending_idx[~has_edge]
            context_idx, has_context = _search_sorted_keys(
                level.contexts, keys[~has_edge] >> 8
            )
            bits[pending_idx[has_context]] += level.escape_bits[
                context_idx[has_context]
            ]
        bits[pending_idx] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language. ``name_bits`` holds the negative log2 priors, based on label frequencies."""

    order: int
    languages: list[str]
    trees: list[ContextTree]
    name_bits: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its posterior probability ``score`` and the text's ``bits_per_byte``.

        Null texts and texts without letters get ``und``, score 0 and a null ``bits_per_byte``, as do all
        texts if the model has no languages. Texts are never truncated. Ties are broken by language name
        in ascending order.
        """

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def identify_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(texts[chunk])
                    for chunk in iter_chunks(texts, _CHUNK_BYTES)
                ]
            )

        return identify_udf(sanitize_text(text))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        data, offsets = byte_view(texts)
        encoded = pa.array(_grams(data, offsets, self.order)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        sort_idx = np.argsort(unique_ngrams)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        bits = np.empty(len(unique_ngrams))
        for lang_idx, tree in enumerate(self.trees):
            bits[sort_idx] = tree.code_lengths(unique_ngrams[sort_idx])
            lengths[non_empty_idx, lang_idx] = np.add.reduceat(
                bits[ngram_idx], offsets[non_empty_idx]
            )
        return lengths

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        is_undetermined = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) | (not self.trees)
        best_idx = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if self.trees:
            lengths = self.code_lengths(texts)
            total_bits = lengths + self.name_bits
            best_idx = total_bits.argmin(axis=1)
            score = 1 / np.exp2(total_bits.min(axis=1, keepdims=True) - total_bits).sum(
                axis=1
            )
            bits_per_byte = lengths[np.arange(len(texts)), best_idx] / np.maximum(
                pc.binary_length(texts).to_numpy(), 1
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(is_undetermined, 0, best_idx + 1)
        )
        columns = [
            predictions,
            pa.array(np.where(is_undetermined, 0.0, score)),
            pa.array(bits_per_byte, mask=is_undetermined),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_languages(labelled_df: DataFrame, order: int = 3) -> LanguageModel:
    """Fit a model on all ``(text, lang)`` rows, untruncated. Rows missing either are ignored; duplicates count once.

    N-grams are counted per partition, and only potentially duplicate texts are shuffled. The model is sent to
    every task and grows with the number of distinct n-grams of ``order + 1`` bytes in each language.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    texts_df = _labelled_texts(labelled_df)
    text_counts_df = materialize(
        texts_df.groupBy("lang", "text_hash").agg(F.count("*").alias("copies"))
    )
    label_counts = dict(sorted(text_counts_df.groupBy("lang").count().collect()))
    distinct_df = bloom_deduplicate(
        texts_df, text_counts_df.where("copies > 1"), "text_hash"
    ).select("lang", "text")
    release(text_counts_df)
    if not label_counts:
        return LanguageModel(order, [], [], np.zeros(0))

    partial_counts_df = distinct_df.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    ngram_counts = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    tables = [
        ngram_counts.filter(pc.field("lang") == language) for language in label_counts
    ]
    trees = [
        ContextTree(table["gram"].to_numpy(), table["count"].to_numpy(), order)
        for table in tables
    ]
    prior_bits = np.array(
        [
            math.log2(sum(label_counts.values()) / count)
            for count in label_counts.values()
        ]
    )
    return LanguageModel(order, list(label_counts), trees, prior_bits)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.identify` for each row, including duplicates.

    A null doc_id is preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs_df.select("doc_id", model.identify("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def fit_bits_per_byte_limits(
    labelled_df: DataFrame,
    model: LanguageModel,
    train_df: DataFrame,
    tolerance: float = 1.75,
) -> dict[str, float]:
    """Return the maximum accepted bits per byte for each of the model's languages.

    The limit is ``tolerance`` times the median over the language's deduplicated ``(text, lang)`` rows.
    Texts in ``train_df``, the model's training data, are excluded because they would bias the median low.
    The limit is capped at 8 and defaults to 8 if no held-out text remains.
    """
    texts_df = _labelled_texts(labelled_df).where(col("lang").isin(model.languages))
    # Rounding keeps cardinality low, so the exact median only needs small partial aggregates.
    rates_df = texts_df.select(
        "lang",
        "text_hash",
        F.round(model.identify("text")["bits_per_byte"], 2).alias("rate"),
    )
    holdout_df = rates_df.distinct().join(
        _labelled_texts(train_df).select("text_hash").distinct(), "text_hash", "anti"
    )
    medians = dict(holdout_df.groupBy("lang").agg(median("rate")).dropna().collect())
    return {
        language: min(tolerance * medians.get(language, math.inf), 8.0)
        for language in model.languages
    }


def is_known_language(
    text: Column | str, model: LanguageModel, limits: Mapping[str, float]
) -> Column:
    """Check whether a text is within its predicted language's bits-per-byte limit. False for ``und``."""
    prediction = model.identify(text)
    n_bytes = octet_length(text)
    limit = create_map(*(lit(value) for pair in limits.items() for value in pair))[
        prediction["lang_pred"]
    ]
    return (
        (prediction["bits_per_byte"] - limit) * sqrt(n_bytes) <= UNIFORM_BITS_PER_BYTE
    ).eqNullSafe(True)


def _labelled_texts(df: DataFrame) -> DataFrame:
    texts_df = df.select("lang", sanitize_text()).where(
        "lang IS NOT NULL AND text != ''"
    )
    return texts_df.withColumn("text_hash", xxhash64("text"))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                ngrams, counts = np.unique(
                    _grams(*byte_view(texts[chunk]), order), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes before it into an integer, with the current byte in the lowest bits."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = _last_bytes(
        np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,)), order + 1
    )
    for position in range(order):
        pad_idx = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[pad_idx] |= int.from_bytes(
            [START_PADDING_BYTE] * (order - position)
        ) << 8 * (position + 1)
    return ngrams


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
