"""Latent semantic indexing of passages using TF-IDF vectors and distributed randomised SVD.

A passage is a sliding window of :data:`PASSAGE_WORDS` words with a stride of half a window, so any
span of up to half a window is fully contained in some passage. Feature hashing maps words to a fixed
number of features, which covers every word without a vocabulary. Each word counts at most once per
half window, so a repeated word cannot dominate the vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchglass.llm.matrices import sum_over_batches
from watchglass.llm.texts import (
    HashedSpans,
    iter_chunks,
    segment_ids,
    places,
    tokenize_words,
)

HALF_PASSAGE_WORDS = 16
PASSAGE_WORDS = 2 * HALF_PASSAGE_WORDS
NUM_FEATURES = 2**18
# Pads unused slots in a half window. Its index follows all real features and its weight is zero.
PADDING_FEATURE = NUM_FEATURES
_ROWS_PER_CHUNK = 1024
_FAN_IN = 8
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Passages:
    """Passages from a batch of texts. Passage ``i`` spans rows ``first[i]`` and ``first[i] + 1`` of ``halves``."""

    halves: np.ndarray
    first: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, words: HashedSpans) -> Passages:
        n_halves = np.where(
            words.counts > 0, np.maximum(-(-words.counts // HALF_PASSAGE_WORDS), 2), 0
        )
        offsets = np.cumsum(n_halves) - n_halves
        n_passages = np.maximum(n_halves - 1, 0)
        slots = np.full(n_halves.sum() * HALF_PASSAGE_WORDS, PADDING_FEATURE, np.int32)
        slots[
            np.repeat(offsets * HALF_PASSAGE_WORDS, words.counts) + places(words.counts)
        ] = words.hashes & (NUM_FEATURES - 1)
        halves = np.sort(slots.reshape(-1, HALF_PASSAGE_WORDS), axis=1)
        text_idx = segment_ids(n_passages)
        passage_idx = places(n_passages)
        return cls(
            np.where(_is_run_start(halves), halves, PADDING_FEATURE),
            offsets[text_idx] + passage_idx,
            text_idx,
            passage_idx * HALF_PASSAGE_WORDS,
        )

    def features(self) -> np.ndarray:
        """Return one sorted row of feature indices per passage."""
        return np.sort(
            np.hstack([self.halves[self.first], self.halves[self.first + 1]]), axis=1
        )

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        features = self.features()
        run_starts = np.flatnonzero(_is_run_start(features))
        weights = (
            np.diff(run_starts, append=features.size)
            * idf[features.ravel()[run_starts]]
        )
        return np.sqrt(
            np.bincount(run_starts // PASSAGE_WORDS, weights**2, len(features))
        ).astype(np.float32)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over all passages in the ``text`` column."""

    def count_passages_per_feature(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(NUM_FEATURES + 2, np.int64)
        for chunk in iter_chunks(batch["text"]):
            features = Passages.of(tokenize_words(batch["text"][chunk])).features()
            counts[:-1] += np.bincount(
                features[_is_run_start(features)], minlength=NUM_FEATURES + 1
            )
            counts[-1] += len(features)
        return counts

    counts = sum_over_batches(
        texts.select("text"), count_passages_per_feature, (NUM_FEATURES + 2,)
    )
    return np.append(np.log((counts[-1] + 2) / (counts[:NUM_FEATURES] + 1)), 0).astype(
        np.float32
    )


@dataclass(frozen=True)
class LatentSpace:
    """LSI projection. ``terms[row_of[feature]]`` is the feature's IDF times its row of the right singular vectors."""

    idf: np.ndarray
    row_of: np.ndarray
    terms: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        return self.sums(passages) / passages.lengths(self.idf)[:, None]

    def sums(self, passages: Passages) -> np.ndarray:
        """Project the passages' unnormalised TF-IDF vectors into the latent space."""
        half_sums = _row_sums(self.terms, self.row_of[passages.halves])
        return (half_sums[:-1] + half_sums[1:]).take(passages.first, axis=0)


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    features: np.ndarray,
    rank: int,
    iterations: int = 2,
    spare: int = 16,
    guide: DataFrame | None = None,
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors to the passages of ``(text, weight)``, restricted to ``features``.

    The passage matrix A stays distributed: subspace iteration from ``rank + spare`` random directions Q only
    needs to aggregate A^T A Q (Halko, Martinsson and Tropp, 2011). The singular vectors come from the Nystrom
    approximation of the final pass, which always covers all texts. If a small subset carries much of the weight,
    pass it as ``guide`` to use it for the earlier iterations and scan ``texts`` only once.
    """
    # Map all unselected features to a trailing zero row.
    feature_to_row = np.full(NUM_FEATURES + 1, len(features), np.int32)
    feature_to_row[features] = np.arange(len(features))

    def build_space(directions: np.ndarray) -> LatentSpace:
        terms = np.vstack(
            [directions * idf[features, None], np.zeros(directions.shape[1])]
        )
        return LatentSpace(idf, feature_to_row, np.ascontiguousarray(terms, np.float32))

    product = np.random.default_rng(0).standard_normal(
        (len(features), min(rank + spare, len(features)))
    )
    for df in [texts if guide is None else guide] * iterations + [texts]:
        basis = np.linalg.qr(product).Q
        batch_fn = partial(_gram_product, space=build_space(basis))
        product = (
            sum_over_batches(df.select("text", "weight"), batch_fn, basis.shape)
            * idf[features, None]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > _ROUNDING_TOLERANCE * eigenvalues.max()
    return build_space(
        np.linalg.svd(
            product
            @ eigenvectors[:, is_significant]
            / np.sqrt(eigenvalues[is_significant]),
            full_matrices=False,
        ).U[:, :rank]
    )


def _gram_product(batch: pa.RecordBatch, space: LatentSpace) -> np.ndarray:
    """Compute a batch's A^T A Q before per-row IDF scaling. A is never built, so cost scales with the word count."""
    product = np.zeros(space.terms.shape, np.float32)
    for chunk in iter_chunks(batch["text"]):
        passages = Passages.of(tokenize_words(batch["text"][chunk]))
        scale = batch["weight"][chunk].to_numpy()[passages.text] / passages.lengths(
            space.idf
        )
        projections = space.sums(passages)
        projections *= np.square(scale, dtype=np.float32)[:, None]
        # Each half window belongs to both the passage it starts and the previous passage.
        padded_projections = np.zeros(
            (len(passages.halves) + 2, projections.shape[1]), np.float32
        )
        padded_projections[passages.first + 1] = projections
        targets = space.row_of[passages.halves].ravel()
        selected_idx = np.flatnonzero(targets < len(product) - 1)
        _scatter_add_rows(
            product,
            targets[selected_idx],
            padded_projections[:-1] + padded_projections[1:],
            selected_idx // HALF_PASSAGE_WORDS,
        )
    return product[:-1]


def _row_sums(matrix: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Compute ``matrix[row_idx].sum(axis=1)`` in chunks that fit in the CPU cache."""
    sums = np.empty((len(row_idx), matrix.shape[1]), np.float32)
    chunk_size = _ROWS_PER_CHUNK // row_idx.shape[1]
    for start in range(0, len(row_idx), chunk_size):
        matrix.take(row_idx[start : start + chunk_size].T, axis=0).sum(
            axis=0, out=sums[start : start + chunk_size]
        )
    return sums


def _scatter_add_rows(
    out: np.ndarray, targets: np.ndarray, matrix: np.ndarray, sources: np.ndarray
) -> None:
    """Faster equivalent of ``np.add.at(out, targets, matrix[sources])``. The last row of ``matrix`` must be zero.

    Each target's rows are summed by tree reduction in groups of ``_FAN_IN``, padded with the zero row.
    """
    packed_pairs = np.sort(targets.astype(np.int64) << 32 | sources)
    counts = np.bincount(targets)
    sources = packed_pairs & (2**32 - 1)
    targets = np.flatnonzero(counts)
    counts = counts[counts > 0]
    while len(targets):
        n_groups = -(-counts // _FAN_IN)
        offsets = np.cumsum(n_groups) - n_groups
        is_done = n_groups == 1
        row_idx = np.full((n_groups.sum() + 1, _FAN_IN), len(matrix) - 1)
        row_idx.ravel()[np.repeat(offsets * _FAN_IN, counts) + places(counts)] = sources
        matrix = _row_sums(matrix, row_idx)
        out[targets[is_done]] += matrix[offsets[is_done]]
        targets = targets[~is_done]
        counts = n_groups[~is_done]
        sources = np.flatnonzero(np.repeat(~is_done, n_groups))


def _is_run_start(features: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each feature in each sorted row."""
    is_start = np.ones(features.shape, bool)
    is_start[:, 1:] = features[:, 1:] != features[:, :-1]
    return is_start
