"""Community detection on the entity co-occurrence graph.

Regardless of its size, a document gives each of its entities one unit of weight, split evenly across the others.
The full edge list is never materialized: weights between clusters are derived from per-document member counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from watchglass.operators import graph, network
from watchglass.operators.mentions import dated
from watchglass.operators.ordering import top_per_key
from watchglass.operators.skew import (
    lookup_join,
    salted_join,
    compute_salt_count_from_size,
)
from watchglass.scratch import materialize, materialize_with, release

# Fixed-point scale: weights are summed as integers so that the result does not depend on summation order.
_WEIGHT_SCALE = 2**24


@dataclass(frozen=True)
class CommunityConfig:
    """Maximum community size and thresholds for merging clusters.

    The affinity of two clusters is their edge weight divided by the geometric mean of their total
    weights. This normalisation stops hub entities from merging unrelated communities. A cluster merges
    into another if their edge weight exceeds the weight expected by chance, and the edge either reaches
    ``min_affinity`` or accounts for at least ``min_dependence`` of the cluster's weight.
    """

    reviewable_size: int = 30
    min_affinity: float = 0.05
    min_dependence: float = 0.3


def detect_communities(
    mentions: DataFrame, config: CommunityConfig = CommunityConfig()
) -> DataFrame:
    """Assign each mentioned entity to a connected ``component`` and a ``community`` within it.

    Both are labelled by their minimum member, and no community exceeds ``reviewable_size``. A component
    within that limit is a single community. In larger components, each cluster iteratively merges into its
    highest-affinity neighbour that has enough capacity (affinity clustering; Bateni et al., 2017).
    ``cohesion`` is the fraction of a community's edge weight that is internal, or null if it has no edges.
    """
    initial_memberships = materialize(build_initial_memberships(mentions))
    volumes = (
        initial_memberships.groupBy("node")
        .agg(F.count("*").alias("volume"))
        .join(graph.find_connected_components(initial_memberships), "node")
    )
    component_stats = volumes.groupBy("root").agg(
        F.count("*").alias("size"), F.sum("volume").alias("component_volume")
    )
    is_small = col("size") <= config.reviewable_size
    assignments = materialize(
        lookup_join(volumes, component_stats, ["root"])
        .withColumns(
            {
                "entity": col("node"),
                "node": when(is_small, col("root")).otherwise(col("node")),
            }
        )
        .drop("size")
    )
    memberships = materialize(
        _get_active_memberships(initial_memberships, assignments, config)
    )
    while True:
        edges = materialize(
            heavy_links(memberships, min(config.min_affinity, config.min_dependence))
        )
        candidates, candidate_count = materialize_with(
            _find_merge_candidates(edges, memberships, config), F.count("*")
        )
        merges, merge_count = (
            _select_merges(candidates, config.reviewable_size)
            if candidate_count
            else (None, 0)
        )
        if not merge_count:
            return _add_community_stats(mentions, initial_memberships, assignments)
        next_assignments = materialize(graph.relabel(assignments, "node", merges))
        next_memberships = materialize(
            _get_active_memberships(
                graph.relabel(memberships, "node", merges), next_assignments, config
            )
        )
        release(edges, candidates, merges, assignments, memberships)
        assignments = next_assignments
        memberships = next_memberships


def build_initial_memberships(mentions: DataFrame) -> DataFrame:
    """Return one membership per entity (``node``) and document (``group``) shared with ``others`` entities."""
    return network.get_shared_memberships(mentions).selectExpr(
        "group", "size - 1 AS others", "node", "1L AS seats"
    )


def heavy_links(seats: DataFrame, share: float) -> DataFrame:
    """Return exact ``(node, neighbour, weight)`` for all edges weighing at least ``share`` of an endpoint's ``volume``.

    Lighter edges may also be returned. ``seats`` holds the member count of each ``node`` in each document
    (``group``), with ``others`` being the document's entity count minus one.

    An edge can only reach the threshold if its other endpoint has that fraction of the members of some document,
    which only about ``1 / share`` nodes per document can. The candidate count is therefore linear in document size.
    Each weight is then computed over the documents of the lower-volume endpoint, which is returned as ``node``.
    """
    endpoint = struct("volume", "node")
    document_keys = ["group", "others"]
    node_keys = ["volume", "node"]
    heavy_hitters = seats.where(col("seats") / col("others") >= share).select(
        *document_keys, endpoint.alias("other")
    )
    candidates = (
        salted_join(
            seats.select(*document_keys, endpoint.alias("one")),
            heavy_hitters,
            document_keys,
            compute_salt_count_from_size(seats, "others"),
        )
        .where(col("one") < col("other"))
        .select("one.*", col("other.node").alias("neighbour"))
        .distinct()
    )
    candidate_documents = salted_join(
        seats, candidates, node_keys, compute_salt_count_from_size(seats, "volume")
    )
    shared_documents = candidate_documents.join(
        seats.selectExpr("group", "node AS neighbour", "seats AS their_seats"),
        ["group", "neighbour"],
    )
    return shared_documents.groupBy("node", "neighbour").agg(
        _edge_weight(col("seats") * col("their_seats")).alias("weight")
    )


def _edge_weight(pairs: Column) -> Column:
    return F.sum(ceil(pairs / col("others") * _WEIGHT_SCALE)) / _WEIGHT_SCALE


def _get_active_memberships(
    seats: DataFrame, assignments: DataFrame, config: CommunityConfig
) -> DataFrame:
    """Return the memberships of clusters below the size limit, with each cluster's size and volume."""
    aggregations = F.count("*").alias("size"), F.sum("volume").alias("volume")
    cluster_stats = assignments.groupBy("node", "component_volume").agg(*aggregations)
    member_counts = seats.groupBy("group", "others", "node").agg(
        F.sum("seats").alias("seats")
    )
    return lookup_join(
        member_counts,
        cluster_stats.where(col("size") < config.reviewable_size),
        ["node"],
    )


def _find_merge_candidates(
    edges: DataFrame, seats: DataFrame, config: CommunityConfig
) -> DataFrame:
    """Return edges ``(a, b, affinity, size, neighbour_size)`` from each cluster to its best merge target."""
    both_directions = expr(
        "array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour))"
    )
    cluster_stats = seats.select(
        "node", "volume", "size", "component_volume"
    ).distinct()
    neighbour_stats = cluster_stats.drop("component_volume").toDF(
        "neighbour", "neighbour_volume", "neighbour_size"
    )
    directed_edges = lookup_join(
        edges.select(inline(both_directions), "weight"), cluster_stats, ["node"]
    )
    directed_edges = lookup_join(directed_edges, neighbour_stats, ["neighbour"])
    weight = col("weight")
    volume_product = col("volume").cast("double") * col("neighbour_volume")
    affinity = weight / sqrt(volume_product)
    meets_threshold = (affinity >= config.min_affinity) | (
        weight / col("volume") >= config.min_dependence
    )
    has_capacity = col("size") + col("neighbour_size") <= config.reviewable_size
    candidate = struct(
        affinity.alias("affinity"),
        col("neighbour").alias("b"),
        "size",
        "neighbour_size",
    )
    return (
        directed_edges.where(
            meets_threshold
            & has_capacity
            & (weight > volume_product / col("component_volume"))
        )
        .groupBy(col("node").alias("a"))
        .agg(F.max(candidate).alias("wish"))
        .select("a", "wish.*")
    )


def _select_merges(candidates: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return the accepted merges as a materialized ``(node, root)`` mapping, along with their count.

    Connected candidates all merge if their combined size is within ``limit``. Otherwise only leaf clusters
    (those that no other cluster targets) merge, in descending affinity order while the target has capacity.
    The rest are reconsidered in the next iteration.
    """
    components = graph.find_components_from_edges(candidates)
    targets = candidates.selectExpr("b AS a", "neighbour_size AS size").distinct()
    # A target may have no candidate of its own. It is still part of the merge and counts towards the size limit.
    clusters = candidates.unionByName(
        targets.join(candidates.select("a"), "a", "left_anti"), allowMissingColumns=True
    )
    proposals = graph.relabel(clusters.withColumn("root", col("a")), "root", components)
    proposals = lookup_join(
        proposals, proposals.groupBy("root").agg(F.sum("size").alias("total")), ["root"]
    )
    oversized = proposals.where(col("total") > limit)
    leaves = oversized.join(targets.select("a"), "a", "left_anti")
    ranked_leaves = top_per_key(leaves, ["b"], [desc("affinity"), "a"], limit)
    cumulative_size = col("neighbour_size") + F.sum("size").over(
        Window.partitionBy("b").orderBy("rank_no")
    )
    accepted_leaves = (
        ranked_leaves.withColumn("filled", cumulative_size)
        .where(col("filled") <= limit)
        .select("a", "b")
    )
    accepted = (
        proposals.where(col("total") <= limit)
        .select("a", "root")
        .union(accepted_leaves)
        .toDF("node", "root")
    )
    merges_and_count = materialize_with(
        accepted.where(col("node") != col("root")), F.count("*")
    )
    release(components)
    return merges_and_count


def _add_community_stats(
    mentions: DataFrame, initial_memberships: DataFrame, assignments: DataFrame
) -> DataFrame:
    all_entities = (
        dated(mentions).select("entity").distinct().join(assignments, "entity", "left")
    )
    all_assignments = materialize(
        all_entities.select(
            "entity", *(coalesce(key, "entity").alias(key) for key in ("node", "root"))
        )
    )

    def get_labels_and_sizes(key: str, label_col: str) -> DataFrame:
        return all_assignments.groupBy(key).agg(
            F.min("entity").alias(label_col), F.count("*").alias(f"{label_col}_size")
        )

    community_memberships = graph.relabel(
        initial_memberships,
        "node",
        assignments.selectExpr("entity AS node", "node AS root"),
    )
    member_counts = community_memberships.groupBy("group", "others", "node").count()
    count = col("count")
    internal_ratio = least(
        F.round(_edge_weight(count * (count - 1)) / F.sum(count), 6), lit(1.0)
    )
    labelled = lookup_join(
        all_assignments, get_labels_and_sizes("root", "component"), ["root"]
    )
    labelled = lookup_join(
        labelled, get_labels_and_sizes("node", "community"), ["node"]
    )
    cohesion = member_counts.groupBy("node").agg(internal_ratio.alias("cohesion"))
    return lookup_join(labelled, cohesion, ["node"], "left").drop("node", "root")
