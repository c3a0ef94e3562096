"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the normal equations
have a fixed size and can be summed across partitions. Isotonic regression then maps ridge scores to
probabilities. It is fitted on leave-one-out scores, so both steps train on every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop

from watchglass.llm.matrices import sum_over_batches, to_list_array, to_matrix
from watchglass.llm.texts import (
    HashedSpans,
    byte_view,
    iter_chunks,
    segment_ids,
    places,
    build_hashed_spans,
    splitmix64,
    sanitize_text,
    tokenize_words,
)
from watchglass.scratch import materialize, release

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\n\v\f\r",
    "punctuation": b".,;:'\"()-",
    "symbols": b"!#$%&*+/<=>?@[\\]^_`{|}~",
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# The first three are log-scaled. The rest are square roots of fractions of the text's bytes, words or lines.
FEATURE_NAMES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    *_BYTE_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)
_SHORT_WORD_BYTES = 3
# Ridge scores are binned on this grid so that the calibration input has a fixed size.
_SCORE_GRID = np.linspace(-0.5, 1.5, 2001)
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class KernelConfig:
    """Hyperparameters. ``width`` is the Gaussian bandwidth as a multiple of the typical distance from the feature mean."""

    features: int = 512
    width: float = 4.0
    ridge: float = 0.01
    seed: int = 7


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map that approximates the kernel: sines and cosines of random projections, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, mean: np.ndarray, std: np.ndarray, kernel: KernelConfig
    ) -> FourierFeatures:
        directions = np.random.default_rng(kernel.seed).standard_normal(
            (len(mean), kernel.features // 2)
        )
        bandwidths = np.where(std > 1e-6, std, 1) * kernel.width * np.sqrt(len(mean))
        return cls(mean, directions / bandwidths[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(angles))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from the output of :func:`text_features`."""

        @arrow_udf("double")
        def predict_proba(rows: pa.Array) -> pa.Array:
            raw_scores = np.concatenate(
                [
                    self.features.of(batch) @ self.weights
                    for batch in _split_feature_batches(rows)
                ]
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return predict_proba(statistics)


def score_quality(
    docs: DataFrame, labels: DataFrame, kernel: KernelConfig = KernelConfig()
) -> DataFrame:
    """Train on ``labels`` with :func:`fit_quality` and return ``(doc_id, score)`` for every row.

    A score depends only on the full text, so identical texts score the same. Null text is scored as empty.
    Duplicate rows are each scored, a null doc_id is unlabelled, other columns are ignored, and empty
    input returns no rows.
    """
    features_df = materialize(extract_text_features(docs))
    return features_df.select(
        "doc_id",
        fit_quality(features_df, labels, kernel)
        .score(col("statistics"))
        .alias("score"),
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_features("text").alias("statistics"))


def text_features(text: Column | str) -> Column:
    """Return a text's features as an array in :data:`FEATURE_NAMES` order; all are 0 for null or empty text."""

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_compute_features(texts[chunk]).ravel() for chunk in iter_chunks(texts)]
        )
        return to_list_array(values, np.full(len(texts), len(FEATURE_NAMES)))

    return features_udf(sanitize_text(text))


def fit_quality(
    features_df: DataFrame, labels: DataFrame, kernel: KernelConfig = KernelConfig()
) -> QualityModel:
    """Fit a model on the rows of :func:`extract_text_features` that have a ``quality`` of 0 or 1 in ``labels``.

    Rows are deduplicated and conflicting labels are averaged. With no labelled rows every score
    is 0.5; if only one class is present, every score equals that label.
    """
    mean_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    train_df = materialize(
        features_df.distinct().join(mean_labels, "doc_id").select("statistics", "label")
    )
    features = FourierFeatures.drawn(*_fit_scaler(train_df), kernel)

    def iter_labelled_blocks(batch: pa.RecordBatch):
        label_blocks = np.split(
            batch["label"].to_numpy(), range(_BATCH_ROWS, len(batch), _BATCH_ROWS)
        )
        return zip(
            map(features.of, _split_feature_batches(batch["statistics"])), label_blocks
        )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            block.T @ np.column_stack([block, label])
            for block, label in iter_labelled_blocks(batch)
        )

    equations = sum_over_batches(
        train_df, build_normal_equations, (features.size, features.size + 1)
    )
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + kernel.ridge * np.eye(features.size), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def build_leave_one_out_histogram(batch: pa.RecordBatch) -> np.ndarray:
        histogram = np.zeros((2, len(_SCORE_GRID)))
        for block, label in iter_labelled_blocks(batch):
            leverage = ((block @ inverse) * block).sum(axis=1)
            bins = np.searchsorted(
                _SCORE_GRID[:-1], (block @ weights - leverage * label) / (1 - leverage)
            )
            histogram += [
                np.bincount(bins, row_weights, len(_SCORE_GRID))
                for row_weights in (None, label)
            ]
        return histogram

    counts, positives = sum_over_batches(
        train_df, build_leave_one_out_histogram, (2, len(_SCORE_GRID))
    )
    release(train_df)
    return QualityModel(
        features, weights, *fit_isotonic_curve(_SCORE_GRID, counts, positives)
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending ``scores``; return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, counts * scores])[counts > 0]:
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    pool_sizes, pool_positives, score_sums = np.transpose(pools)
    return score_sums / pool_sizes, pool_positives / pool_sizes


def _fit_scaler(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    feature_cols = [col("statistics")[i] for i in range(len(FEATURE_NAMES))]
    moments = train_df.select(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    ).first()
    mean, std = np.nan_to_num(np.array(moments, float))
    return mean, std


def _split_feature_batches(statistics: pa.Array) -> list[np.ndarray]:
    return np.split(
        to_matrix(statistics, len(FEATURE_NAMES)),
        range(_BATCH_ROWS, len(statistics), _BATCH_ROWS),
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = byte_view(texts)
    words = tokenize_words(texts)
    lines = build_hashed_spans(data, offsets, data != ord("\n"))
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    text_ids = segment_ids(words.counts)
    positions = places(words.counts)

    def byte_class_ratio(class_id: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), offsets)
        ) / np.maximum(np.diff(offsets), 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(words.counts, 1)

    lag1_hashes, lag2_hashes = (
        np.roll(words.hashes, lag) * (positions >= lag) for lag in (1, 2)
    )
    trigram_hashes = words.hashes + splitmix64(lag1_hashes + splitmix64(lag2_hashes))
    sizes = [
        words.counts,
        mean_per_word(words.lengths),
        words.counts / np.maximum(lines.counts, 1),
    ]
    ratios = [
        *map(byte_class_ratio, range(len(_BYTE_CLASSES))),
        mean_per_word(words.lengths <= _SHORT_WORD_BYTES),
        mean_per_word(words.hashes == lag1_hashes),
        _duplicate_ratio(words, words.hashes),
        _duplicate_ratio(words, trigram_hashes),
        _duplicate_ratio(lines, lines.hashes),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _duplicate_ratio(spans: HashedSpans, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    text_ids = segment_ids(spans.counts)
    text_id_bits = len(spans.counts).bit_length()
    keys = np.sort(
        text_ids.astype(np.uint64) << (64 - text_id_bits) | hashes >> text_id_bits
    )
    return np.bincount(
        text_ids[1:], keys[1:] == keys[:-1], len(spans.counts)
    ) / np.maximum(spans.counts, 1)
