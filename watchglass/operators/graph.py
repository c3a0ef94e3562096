"""Iterative graph algorithms on DataFrames.

Graphs are represented as ``(node, group)`` membership rows. All nodes in a group are connected, so
a group of any size needs only one row per member. Each algorithm runs to convergence, materialising
every iteration's result in the shared scratch directory and releasing it once it is no longer needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from watchglass.operators.skew import (
    can_broadcast,
    lookup_join,
    compute_salt_count,
    salted_join,
    file_backed_lookup_join,
)
from watchglass.scratch import materialize, materialize_with, release

# Compact the per-iteration label tables once this many accumulate, so that long runs read few directories.
STEPS_PER_MERGE = 8
# Maximum labels to broadcast per iteration. Broadcasts go through the driver, and that cost recurs every iteration.
MAX_BROADCAST_LABELS = 10_000


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-isolated node, where ``root`` is its component's representative node."""
    memberships = memberships.select("node", "group").distinct()
    hubs = memberships.groupBy("group").agg(
        F.min("node").alias("hub"), F.max("node").alias("other")
    )
    star_edges = lookup_join(
        memberships, hubs.where(col("hub") != col("other")).drop("other"), ["group"]
    )
    return find_components_from_edges(
        star_edges.select(col("node").alias("a"), col("hub").alias("b"))
    )


def find_components_from_edges(edges: DataFrame) -> DataFrame:
    """Find the connected components of an ``(a, b)`` edge list. See :func:`find_connected_components`.

    Each iteration merges nodes into leaders chosen by a reseeded hash. This shrinks even a long chain by a
    constant factor, so the number of iterations is logarithmic (randomised contraction; Bögeholz, Brand
    and Todor, 2020).
    """
    edges, edge_count = _normalize_edges(edges)
    leader_tables = []
    while edge_count:
        leader_tables.append(
            materialize(_elect_leaders(edges, seed=len(leader_tables)))
        )
        contracted, edge_count = _normalize_edges(
            relabel(relabel(edges, "a", leader_tables[-1]), "b", leader_tables[-1])
        )
        release(edges)
        edges = contracted

    roots = leader_tables.pop() if leader_tables else edges.toDF("node", "root")
    for leaders in reversed(leader_tables):
        resolved = materialize(relabel(leaders, "root", roots))
        release(leaders, roots)
        roots = resolved
    return roots


def relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from the materialised ``roots`` table, if it has one."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        file_backed_lookup_join(rows, root_lookup, [column], "left")
        .withColumn(column, coalesce("_root", column))
        .select(rows.columns)
    )


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)`` via local edges ``a[i]``-``b[i]``."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_with(normalized.distinct(), F.count("*"))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it can reach within any single Arrow batch of edges."""

    def elect_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch["a_draw"], batch["b_draw"]]
            )
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
            leaders = min_reachable_nodes(a, b, len(hashes))
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(leaders),
                    "draw": hashes[hash_order][leaders],
                }
            )

    hashed_edges = edges.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = hashed_edges.mapInArrow(
        elect_batch_leaders, f"node {node_type}, root {node_type}, draw bigint"
    )
    return candidates.groupBy("node").agg(min_by("root", "draw").alias("root"))


def propagate_min_labels(
    edges: DataFrame, seeds: DataFrame, message: Column
) -> DataFrame:
    """Propagate labels along edges and return the minimum that reaches each node, as ``(node, label)``.

    ``seeds`` holds the initial labels. Along each edge ``(node, neighbour, ...)`` a node sends ``message``,
    an expression over its ``label`` and the edge's columns; null messages are dropped. Only the frontier
    (nodes whose label just improved) sends messages, and each iteration materialises only those labels.
    The frontier is broadcast when small; the edges and labels from earlier iterations are never broadcast.
    """
    edges = materialize(edges)
    num_salts = compute_salt_count(edges, ["node"])

    def get_min_labels(labels: DataFrame) -> DataFrame:
        return (
            labels.toDF("node", "label")
            .dropna()
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )

    frontier, frontier_size = materialize_with(
        seeds.select("node", "label"), F.count("*")
    )
    label_tables = [frontier]
    while frontier_size:
        if _can_broadcast_labels(frontier, frontier_size):
            outgoing_edges = edges.join(broadcast(frontier), "node")
        else:
            outgoing_edges = salted_join(
                edges, frontier.hint("merge"), ["node"], num_salts
            )
        candidates = get_min_labels(outgoing_edges.select("neighbour", message))
        frontier, frontier_size = _find_improved_labels(
            candidates, reduce(DataFrame.union, label_tables)
        )
        if len(label_tables) == STEPS_PER_MERGE:
            compacted = materialize(
                get_min_labels(reduce(DataFrame.union, label_tables))
            )
            release(*label_tables)
            label_tables = [compacted]
        label_tables.append(frontier)
    release(edges)
    return get_min_labels(reduce(DataFrame.union, label_tables))


def _can_broadcast_labels(labels: DataFrame, count: int) -> bool:
    return count <= MAX_BROADCAST_LABELS and can_broadcast(labels)


def _find_improved_labels(
    candidates: DataFrame, known: DataFrame
) -> tuple[DataFrame, int]:
    """Materialise and count the candidate labels that are lower than every known label for their node."""
    temp_tables = []
    if not can_broadcast(known):
        # Materialise the candidates to get their size. If small, broadcast them to filter known labels without a shuffle.
        candidates, count = materialize_with(candidates, F.count("*"))
        temp_tables = [candidates]
        if _can_broadcast_labels(candidates, count):
            known = known.join(
                broadcast(candidates.select("node")), "node", "left_semi"
            )
    known_labels = known.toDF("known_node", "known_label").hint("merge")
    is_dominated = (col("node") == col("known_node")) & (
        col("known_label") <= col("label")
    )
    result = materialize_with(
        candidates.join(known_labels, is_dominated, "anti"), F.count("*")
    )
    release(*temp_tables)
    return result


def smooth_over_neighbours(
    memberships: DataFrame, base_values: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Solve ``value = (1 - share) * base + share * mean value of the neighbours`` for non-isolated nodes.

    ``memberships`` must be distinct and include the group ``size``, which must be at least 2. A neighbour
    counts once per shared group. ``base_values`` is ``(node, base)``. Returns ``(node, value)`` within
    ``tolerance`` of the exact solution. Uses momentum (second-order Richardson iteration), which
    roughly halves the number of iterations.
    """
    if not 0 < share < 1:
        raise ValueError("the neighbours' share must lie between 0 and 1")
    momentum = 2 / (1 + (1 - share**2) ** 0.5)
    num_node_salts = compute_salt_count(memberships, ["node"])
    num_group_salts = compute_salt_count(memberships, ["group"])
    # Exclude the node's own contribution, which is counted once in each of its groups.
    neighbour_mean = (col("sum") - col("own") * col("guess")) / (
        col("count") - col("own")
    )
    value = (1 - share) * col("base") + share * neighbour_mean
    state_updates = {
        "value": value,
        "guess": momentum * (value - col("previous")) + col("previous"),
        "previous": col("guess"),
    }

    def run_iteration(state: DataFrame) -> DataFrame:
        estimates = salted_join(
            memberships, state.select("node", "guess"), ["node"], num_node_salts
        )
        group_sums = estimates.groupBy("group").agg(F.sum("guess").alias("group_sum"))
        neighbourhood_totals = (
            salted_join(memberships, group_sums, ["group"], num_group_salts)
            .groupBy("node")
            .agg(
                F.sum("group_sum").alias("sum"),
                F.sum("size").alias("count"),
                F.count("*").alias("own"),
            )
        )
        return (
            state.join(neighbourhood_totals, "node")
            .withColumns(state_updates)
            .select("node", "base", *state_updates)
        )

    state = base_values.select(
        "node", "base", col("base").alias("guess"), col("base").alias("previous")
    )
    temp_tables = []
    while True:
        state, max_delta = materialize_with(
            run_iteration(state), F.max(F.abs(col("value") - col("previous")))
        )
        release(*temp_tables)
        temp_tables = [state]
        # The update is a contraction mapping with factor ``share``, so the latest change bounds the error.
        if max_delta is None or max_delta * share / (1 - share) <= tolerance:
            return state.select("node", "value")
