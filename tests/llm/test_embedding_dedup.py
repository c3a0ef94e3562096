import math

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    reference_component_ids,
    table,
    with_conflicting_columns,
)
from watchglass.llm.embedding_dedup import IvfSettings, embedding_groups

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_groups(vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return adjacency.sum(axis=1).tolist(), reference_component_ids(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )


def run_embedding_groups(spark, vectors, ivf_settings):
    result = collect_by_id(
        embedding_groups(
            table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
            cells=ivf_settings,
        )
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result.values())
    return [
        [result[vec_id][column] for vec_id in range(len(vectors))]
        for column in ("n_links", "component_id")
    ]


def test_links_across_cells_and_tiles_are_counted_exactly_once(spark, as_if_large):
    rng = np.random.default_rng(0)
    random_vectors = rng.standard_normal((300, 5))
    dense_cluster = random_vectors[0] + 0.02 * rng.standard_normal((120, 5))
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            random_vectors[:40],
            random_vectors[:10],
            3 * random_vectors[:5],
        ]
    )
    assert run_embedding_groups(
        spark, vectors, IvfSettings(math.inf, iterations=1, tile_rows=32)
    ) == list(brute_force_groups(vectors))


def test_default_index_recalls_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1200, 64))
    vectors = np.vstack([originals, originals + 0.3 * rng.standard_normal((1200, 64))])
    (actual, _), (expected, _) = run_embedding_groups(
        spark, vectors, IvfSettings()
    ), brute_force_groups(vectors)
    assert sum(expected) > 1500
    assert all(
        actual_links <= expected_links
        for actual_links, expected_links in zip(actual, expected)
    )
    assert sum(actual) / sum(expected) >= 0.99


def generate_low_rank_pairs(rng, num_pairs, dim):
    """Generate near-threshold pairs in a 16-dimensional subspace, rotated to use all ``dim`` coordinates."""
    originals = rng.standard_normal((num_pairs, 16))
    low_dim_vectors = np.vstack(
        [originals, originals + 0.3 * rng.standard_normal((num_pairs, 16))]
    )
    return low_dim_vectors @ np.linalg.qr(rng.standard_normal((dim, 16))).Q.T


@pytest.mark.parametrize(
    "bystanders", [0, 3000], ids=["alone", "among vectors in all directions"]
)
def test_recall_is_independent_of_embedding_dimension(spark, bystanders):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            generate_low_rank_pairs(rng, 2500 - bystanders // 2, 1024),
            rng.standard_normal((bystanders, 1024)),
        ]
    )
    (actual, _), (expected, _) = run_embedding_groups(
        spark, vectors, IvfSettings()
    ), brute_force_groups(vectors)
    assert sum(expected) > 1200 and 0.99 <= sum(actual) / sum(expected) <= 1


def test_high_dimensional_outlier_does_not_affect_links(spark):
    rows = list(
        enumerate(generate_low_rank_pairs(np.random.default_rng(3), 600, 64).tolist())
    )
    tables = (
        table(spark, VECTORS_SCHEMA, input_rows)
        for input_rows in (rows, [*rows, (-1, [1.0] * 100_000)])
    )
    baseline, with_outlier = (
        sorted(embedding_groups(vectors, cells=IvfSettings(1.0)).collect())
        for vectors in tables
    )
    assert with_outlier == [(-1, 0, -1, True), *baseline]


def test_cosine_threshold_is_inclusive(spark):
    vectors = table(
        spark, VECTORS_SCHEMA, [(0, [1.0, 0.0, 0.0, 0.0]), (1, [1.0, 1.0, 1.0, 1.0])]
    )
    link_counts = [
        embedding_groups(vectors, threshold).first().n_links
        for threshold in (0.5, math.nextafter(0.5, 1))
    ]
    assert link_counts == [1, 0]


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 1.0, 0.0]]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, -1.0]),
        (22, [1.0, -1.0]),
    ]
    vectors = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    result = embedding_groups(vectors, cells=IvfSettings(iterations=1, tile_rows=1))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    linked = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (22, 1, 22, True),
    ]
    assert sorted(map(tuple, result.collect())) == singletons + linked


def test_tables_without_valid_vectors(spark):
    assert embedding_groups(table(spark, VECTORS_SCHEMA, [])).collect() == []
    assert [
        tuple(row)
        for row in embedding_groups(table(spark, VECTORS_SCHEMA, [(4, None)])).collect()
    ] == [(4, 0, 4, True)]
