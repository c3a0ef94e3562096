"""Near-duplicate embedding detection using spherical k-means cells and blocked cosine similarity.

Each vector is assigned to the cell of its nearest centroid (its home cell) and replicated to cells with a
nearby boundary, so near-duplicates on opposite sides are still compared. Cells are processed in tiles of
bounded size. Each tile emits link counts and one edge per vector instead of every matching pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from watchglass.llm.groups import with_component_ids
from watchglass.llm.matrices import (
    list_lengths,
    sum_over_batches,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from watchglass.llm.texts import segment_ids
from watchglass.operators.graph import min_reachable_nodes
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize, release

# Compare vectors with centroids in blocks that fit in the CPU cache but are large enough for an efficient matmul.
_PRODUCTS_PER_CHUNK = 2**15
_MIN_BLOCK_ROWS = 16
# If at most this many vectors have a given dimension, skip clustering and put them all in one cell.
_SINGLE_CELL_MAX_ROWS = 16
_CELL_KEY = ["width", "cell"]
_TILE_KEY = [*_CELL_KEY, "across", "down"]


@dataclass(frozen=True)
class IvfSettings:
    """Inverted file (IVF) index settings. ``n`` distinct vectors of equal dimension get about ``sqrt(n)`` cells.

    If two linked vectors are in different cells, one is within half their distance of the boundary. Only a
    fraction of that distance is normal to the boundary, and it shrinks as the data's intrinsic dimension grows.
    Each vector estimates this fraction from its angles to the centroids, regardless of embedding dimension,
    and probes cells within ``border_sigmas`` times the estimate. ``math.inf`` guarantees full recall.
    """

    border_sigmas: float = 4.0
    iterations: int = 4
    # Approximate number of vectors sampled per cell to fit the centroids. All vectors are still indexed.
    sample_per_cell: int = 256
    # Size limit for the centroids, which are sent to every task. This also caps the number of cells.
    centroid_bytes: int = 64 * 2**20
    tile_rows: int = 1024


def embedding_groups(
    vectors_df: DataFrame, threshold: float = 0.95, cells: IvfSettings = IvfSettings()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Vectors are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``component_id`` is the minimum vec_id in the connected component, and that vector is marked ``kept``.
    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors of
    different dimensions are processed independently. Identical vectors are compared once, and repeated
    rows count as duplicates. A null vec_id is never used to identify a group. Other columns are ignored,
    and empty input returns no rows.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    content_hash = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    hashed_df = vectors_df.select(
        "vec_id", vector, when(is_valid, content_hash).alias("content")
    )
    distinct_df = materialize(
        hashed_df.where("content IS NOT NULL")
        .groupBy("content")
        .agg(count("*").alias("copies"), first(vector).alias("embedding"))
        .withColumns({"node": monotonically_increasing_id(), "width": size(vector)})
    )
    assigned_df = materialize(
        _assign_cells(distinct_df, math.sqrt(2 - 2 * threshold) / 2, cells)
    )
    links_df = materialize(_compare_in_tiles(assigned_df, threshold, cells.tile_rows))
    release(assigned_df)

    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("others"))
    n_links = (col("copies") - 1 + coalesce("others", lit(0))).alias("n_links")
    nodes_df = distinct_df.join(link_counts_df, "node", "left").select(
        "content", "node", n_links
    )
    joined_df = lookup_join(
        hashed_df.select("vec_id", "content"), nodes_df, ["content"], "left"
    ).drop("content")
    components_df = with_component_ids(
        joined_df, "vec_id", links_df.selectExpr("node AS a", "leader AS b")
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return components_df.select(
        "vec_id", coalesce("n_links", lit(0)).alias("n_links"), "component_id", is_kept
    )


def fit_centroids(
    vectors_df: DataFrame, n_rows: int, dim: int, cells: IvfSettings = IvfSettings()
) -> np.ndarray:
    """Fit unit-norm centroids to ``n_rows`` distinct vectors using Lloyd's algorithm with per-partition sums."""
    n_cells = max(1, min(math.isqrt(n_rows), cells.centroid_bytes // (8 * dim)))
    sample_hash = xxhash64("embedding")
    sample_df = materialize(
        vectors_df.where(
            pmod(sample_hash, lit(n_rows)) < n_cells * cells.sample_per_cell
        ).select("embedding")
    )
    centroids = normalize_rows(
        to_matrix(
            sample_df.orderBy(sample_hash).limit(n_cells).toArrow()["embedding"], dim
        )
    )
    for _ in range(cells.iterations):
        sums = sum_over_batches(
            sample_df, partial(_cell_sums, centroids=centroids), centroids.shape
        )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    release(sample_df)
    return centroids


def _iter_centroid_similarities(vectors: pa.Array, centroids: np.ndarray):
    block_rows = max(_MIN_BLOCK_ROWS, _PRODUCTS_PER_CHUNK // max(centroids.shape))
    for start in range(0, len(vectors), block_rows):
        unit_vectors = normalize_rows(
            to_matrix(vectors.slice(start, block_rows), centroids.shape[1])
        )
        yield unit_vectors, unit_vectors @ centroids.T


def _cell_sums(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    sums = np.zeros_like(centroids)
    for unit_vectors, cosines in _iter_centroid_similarities(
        batch["embedding"], centroids
    ):
        np.add.at(sums, cosines.argmax(axis=1), unit_vectors)
    return sums


def _assign_cells(
    distinct_df: DataFrame, half_distance: float, cells: IvfSettings
) -> DataFrame:
    """Assign each vector its ``home`` cell and all ``cells`` it probes, using a separate index per ``width``."""
    # Safe to collect: one row per frequent dimension, so the row count is bounded by the largest dimension.
    counts_by_dim = dict(
        distinct_df.groupBy("width")
        .count()
        .where(col("count") > _SINGLE_CELL_MAX_ROWS)
        .collect()
    )
    single_cell = struct(lit(0).alias("home"), array(lit(0)).alias("cells"))
    assigned_dfs = [
        distinct_df.where(~col("width").isin(*counts_by_dim)).withColumn(
            "place", single_cell
        )
    ]
    for dim, n_rows in counts_by_dim.items():
        same_dim_df = distinct_df.where(col("width") == dim)
        assignment = _cell_assignment_column(
            fit_centroids(same_dim_df, n_rows, dim, cells),
            half_distance,
            cells.border_sigmas,
        )
        assigned_dfs.append(same_dim_df.withColumn("place", assignment))
    return reduce(DataFrame.union, assigned_dfs).select(
        "node", "copies", "width", "embedding", "place.*"
    )


def _cell_assignment_column(
    centroids: np.ndarray, half_distance: float, sigmas: float
) -> Column:
    @arrow_udf("home int, cells array<int>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        chunks = []
        for _, cosines in _iter_centroid_similarities(vectors, centroids):
            home_cells = cosines.argmax(axis=1).astype(np.int32)
            home_cosines = cosines.max(axis=1, keepdims=True)
            centroid_cosines = centroids[home_cells] @ centroids.T
            probe_radius = half_distance * np.minimum(
                sigmas
                * _estimate_boundary_cosine(cosines, home_cosines, centroid_cosines),
                1,
            )
            is_probed = (
                home_cosines - cosines
                <= probe_radius * np.sqrt(np.maximum(2 - 2 * centroid_cosines, 0))
                + 1e-7
            )
            probed_cells = to_list_array(
                np.nonzero(is_probed)[1].astype(np.int32), is_probed.sum(axis=1)
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(home_cells), probed_cells], ["home", "cells"]
                )
            )
        return pa.concat_arrays(chunks)

    return assign_cells_udf("embedding")


def _estimate_boundary_cosine(
    cosines: np.ndarray, home_cosines: np.ndarray, centroid_cosines: np.ndarray
) -> np.ndarray:
    """Estimate, per vector, the typical cosine between a displacement in the data and a cell boundary normal.

    The vector's residual from its centroid is a proxy for the displacement to a near-duplicate, and is compared
    with the directions to all other centroids. The fourth moment accounts for vectors in regions of lower
    intrinsic dimension. The estimated dimension is capped at the number of centroids, as they cannot span more.
    """
    squared_cosines = (cosines - home_cosines * centroid_cosines) ** 2 / np.maximum(
        (1 - home_cosines**2) * (1 - centroid_cosines**2), 1e-12
    )
    second_moment, fourth_moment = (
        powers.mean(axis=1, keepdims=True)
        for powers in (squared_cosines, squared_cosines**2)
    )
    return np.sqrt(
        np.maximum(
            np.maximum(
                second_moment, fourth_moment / np.maximum(3 * second_moment, 1e-12)
            ),
            1 / cosines.shape[1],
        )
    )


def _compare_in_tiles(
    assigned_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare each cell's home vectors with all vectors that probe it, in tiles distributed across tasks."""
    probes_df = assigned_df.withColumn("cell", explode("cells"))
    is_home_cell = col("cell") == col("home")
    grid_sizes_df = probes_df.groupBy(_CELL_KEY).agg(
        ceil(count_if(is_home_cell) / tile_rows).alias("n_across"),
        ceil(count("*") / tile_rows).alias("n_down"),
    )
    probes_df = lookup_join(probes_df, grid_sizes_df.where("n_across > 0"), _CELL_KEY)

    def group_by_tile(df: DataFrame, hash_axis: str, replication_axis: str):
        df = df.withColumn(hash_axis, pmod(xxhash64("node"), col(f"n_{hash_axis}")))
        df = df.withColumn(
            replication_axis,
            explode(sequence(lit(0), col(f"n_{replication_axis}") - 1)),
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        columns = (
            col(name).alias(name) for name in df.drop("n_across", "n_down").columns
        )
        return df.select(*columns).groupBy(*_TILE_KEY)

    def compare_tile(
        tile_key: tuple, home_vectors: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        return _summarise_tile_links(
            home_vectors,
            candidates,
            _tile_links(home_vectors, candidates, tile_key[0].as_py(), threshold),
        )

    home_groups = group_by_tile(probes_df.where(is_home_cell), "across", "down")
    candidate_groups = group_by_tile(probes_df.drop("cells"), "down", "across")
    return home_groups.cogroup(candidate_groups).applyInArrow(
        compare_tile, "node long, n_links long, leader long"
    )


def _tile_links(
    home_vectors: pa.Table, candidates: pa.Table, dim: int, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs that meet the similarity threshold and should be counted in this tile."""
    left = home_vectors["embedding"]
    right = candidates["embedding"]
    is_linked = (
        normalize_rows(to_matrix(left, dim)) @ normalize_rows(to_matrix(right, dim)).T
        >= threshold
    )

    # A pair appears twice if each vector probes the other's home cell. Count it only in that of the smaller node ID.
    candidate_homes, home_idx = np.unique(
        candidates["home"].to_numpy(), return_inverse=True
    )
    probe_rows = segment_ids(list_lengths(home_vectors["cells"]))
    probed_cells = pc.list_flatten(home_vectors["cells"]).to_numpy()
    is_candidate_home = np.isin(probed_cells, candidate_homes)
    probe_mask = np.zeros((len(home_vectors), len(candidate_homes)), bool)
    probe_mask[
        probe_rows[is_candidate_home],
        np.searchsorted(candidate_homes, probed_cells[is_candidate_home]),
    ] = True
    return is_linked & (
        ~probe_mask[:, home_idx]
        | (home_vectors["node"].to_numpy()[:, None] < candidates["node"].to_numpy())
    )


def _summarise_tile_links(
    home_vectors: pa.Table, candidates: pa.Table, is_linked: np.ndarray
) -> pa.Table:
    combined = pa.concat_tables(
        [table.select(["node", "copies"]) for table in (home_vectors, candidates)]
    )
    nodes, first_idx, node_idx = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_idx]
    row_idx, col_idx = np.nonzero(is_linked)
    src = node_idx[row_idx]
    dst = node_idx[len(home_vectors) + col_idx]
    n_links = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    roots = nodes[min_reachable_nodes(src, dst, len(nodes))]
    return pa.table({"node": nodes, "n_links": n_links, "leader": roots}).filter(
        n_links > 0
    )
