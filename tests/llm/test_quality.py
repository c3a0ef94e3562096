import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from watchglass.llm.quality import (
    _SCORE_GRID,
    FEATURE_NAMES,
    FourierFeatures,
    KernelConfig,
    extract_text_features,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_KERNEL = KernelConfig(features=64)
# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join(tokens[:1] * len(tokens)),
    lambda tokens: "\n".join([" ".join(tokens[:4])] * (len(tokens) // 4)),
]


def generate_labelled_texts(count):
    for doc_id in range(count):
        tokens = words(doc_id, 30 + doc_id)
        yield (
            (" ".join(tokens), 1)
            if doc_id % 2
            else (TEXT_CORRUPTIONS[doc_id % 3](tokens), 0)
        )


def test_text_features_match_hand_computed_values(spark):
    result = collect_by_id(
        extract_text_features(
            documents(spark, ["Go go, go 12!\nlonger\nlonger", None, ""])
        )
    )
    log_features = result[0].statistics[:3]
    sqrt_features = result[0].statistics[3:]
    assert dict(
        zip(FEATURE_NAMES, [*log_features, *np.square(sqrt_features)])
    ) == pytest.approx(
        {
            "words": np.log(7),
            "bytes_per_word": np.log1p(20 / 6),
            "words_per_line": np.log(3),
            "capitals": 1 / 27,
            "digits": 2 / 27,
            "spaces": 5 / 27,
            "punctuation": 1 / 27,
            "symbols": 1 / 27,
            "short_words": 4 / 6,
            "doubled_words": 3 / 6,
            "repeated_words": 3 / 6,
            "repeated_phrases": 0,
            "repeated_lines": 1 / 3,
        }
    )
    assert result[1].statistics == result[2].statistics == [0] * len(FEATURE_NAMES)


def test_fourier_feature_dot_products_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 4))
    features = FourierFeatures.drawn(
        np.zeros(4), np.ones(4), KernelConfig(features=20_000, width=1.0)
    ).of(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 4)), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators():
    scores, positive_rates = fit_isotonic_curve(
        np.arange(5.0), np.array([2, 1, 0, 3, 1]), np.array([0, 1, 0, 1, 1])
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 2.5, 4], [0, 0.5, 1])


def test_aggregated_normal_equations_give_ridge_solution(spark):
    texts, labels = zip(*generate_labelled_texts(60))
    features_df = extract_text_features(documents(spark, list(texts)))
    model = fit_quality(
        features_df.union(features_df),
        table(spark, LABELS_SCHEMA, list(enumerate(labels)) * 2),
        SMALL_KERNEL,
    )
    design = model.features.of(
        np.array([row.statistics for row in sorted(features_df.collect())])
    )
    assert design.T @ (labels - design @ model.weights) == pytest.approx(
        SMALL_KERNEL.ridge * model.weights, abs=1e-8
    )


def test_calibrated_scores_match_dense_leave_one_out_reference(spark):
    texts, labels = zip(*generate_labelled_texts(60))
    labels = np.array(labels) ^ (
        np.random.default_rng(0).random(60) < np.linspace(0, 0.6, 60)
    )
    docs = documents(spark, list(texts))
    labels_df = table(spark, LABELS_SCHEMA, list(enumerate(labels.tolist())))
    text_features = np.array(
        [row.statistics for row in sorted(extract_text_features(docs).collect())]
    )
    design = FourierFeatures.drawn(
        text_features.mean(axis=0), text_features.std(axis=0), SMALL_KERNEL
    ).of(text_features)

    def fit_ridge(rows):
        gram = design[rows].T @ design[rows] + SMALL_KERNEL.ridge * np.eye(
            design.shape[1]
        )
        return np.linalg.pinv(gram, hermitian=True) @ design[rows].T @ labels[rows]

    loo_scores = [design[row] @ fit_ridge(np.arange(60) != row) for row in range(60)]
    binned = _SCORE_GRID[np.searchsorted(_SCORE_GRID[:-1], loo_scores)]
    bins = np.unique(binned)

    def min_interval_mean(low, score):
        return min(
            labels[(low <= binned) & (binned <= high)].mean()
            for high in bins[bins >= score]
        )

    fitted = np.array(
        [
            max(min_interval_mean(low, score) for low in bins[bins <= score])
            for score in binned
        ]
    )
    levels = np.unique(fitted)
    expected = np.interp(
        design @ fit_ridge(slice(None)),
        [binned[fitted == level].mean() for level in levels],
        levels,
    )
    scores = [
        row.score
        for row in sorted(score_quality(docs, labels_df, SMALL_KERNEL).collect())
    ]
    assert len(levels) > 2 and scores == pytest.approx(expected, abs=1e-6)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    texts, labels = zip(*generate_labelled_texts(200))
    edge_cases = [
        (300, None),
        (301, ""),
        (302, generate_text(0, 150_000)),
        (303, "again"),
        (303, "again"),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*enumerate(texts), *edge_cases])
    )
    train_labels = [
        (doc_id, label) for doc_id, label in enumerate(labels) if doc_id % 5
    ] + [(0, None), (999, 1)]
    rows = score_quality(
        docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, train_labels))
    ).collect()
    scores = dict(rows)
    assert [round(scores[doc_id]) for doc_id in range(0, 200, 5)] == list(labels[::5])
    assert len(rows) == 205 and len(set(rows)) == 204 and scores[300] == scores[301]
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1)], 1.0)])
def test_too_few_labels_give_constant_score(spark, labels, score):
    scores = score_quality(
        documents(spark, ["some words", None]),
        table(spark, LABELS_SCHEMA, labels),
        SMALL_KERNEL,
    )
    assert dict(scores.collect()) == {0: score, 1: score}


def test_empty_table(spark):
    assert (
        score_quality(
            documents(spark, []), table(spark, LABELS_SCHEMA, [(0, 1)]), SMALL_KERNEL
        ).collect()
        == []
    )
