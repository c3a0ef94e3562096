"""Graph operators for entity co-occurrence, identity clustering and fund tracing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from watchglass.functions.entity_types import SANCTIONED
from watchglass.functions.names import trim_and_lowercase_name, names_and_aliases
from watchglass.functions.times import DAY, event_ms
from watchglass.operators import graph
from watchglass.operators.entities import filter_sanctioned
from watchglass.operators.mentions import dated
from watchglass.operators.ordering import last_per_key
from watchglass.operators.relations import filter_document_mentions
from watchglass.operators.screening import flag_sanctioned
from watchglass.operators.skew import grid_join, lookup_join
from watchglass.scratch import materialize, materialize_with

# Pairwise edges are enumerated for documents with up to this many entities; larger ones are processed as groups.
SMALL_DOCUMENT_MAX_ENTITIES = 32
LISTED_RISK = 1.0
UNLISTED_RISK = 0.1


def build_memberships(mentions: DataFrame) -> DataFrame:
    """Map each entity (``node``) to its document and day (``group``). The result may contain duplicates."""
    document_key = concat_ws("/", expr(f"timestamp_ms div {DAY}"), "source_id")
    return filter_document_mentions(mentions).select(
        col("entity").alias("node"), document_key.alias("group")
    )


def get_shared_memberships(mentions: DataFrame) -> DataFrame:
    """Return distinct memberships of multi-entity documents, with the entity count as ``size``."""
    memberships = build_memberships(mentions).distinct()
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    return lookup_join(memberships, group_sizes.where(col("size") > 1), ["group"])


def build_entity_nodes(mentions: DataFrame, sanctioned_names: DataFrame) -> DataFrame:
    """Return one ``node`` per mentioned entity, with an ``is_listed`` sanctions flag."""
    return flag_sanctioned(
        dated(mentions).select("entity").distinct(), sanctioned_names
    ).withColumnRenamed("entity", "node")


def entity_node(column_name: str) -> Column:
    """Return the node ID that :func:`build_edges` uses for an entity."""
    return concat(lit("entity:"), column_name)


def build_edges(
    mentions: DataFrame, size_threshold: int = SMALL_DOCUMENT_MAX_ENTITIES
) -> DataFrame:
    """Build a bidirectional ``(node, neighbour, hops)`` edge list that grows linearly with the input.

    Entities in a small document are connected directly. A large document becomes a hub node whose
    incoming edges cost 0 hops and outgoing edges cost 1, which preserves distances.
    """

    def make_edge(source: Column, target: Column, hops: int) -> Column:
        return struct(
            source.alias("node"), target.alias("neighbour"), lit(hops).alias("hops")
        )

    memberships = materialize(get_shared_memberships(mentions))
    entity = entity_node("node")
    document = concat(lit("document:"), "group")
    direct_edges = array(make_edge(entity, entity_node("neighbour"), 1))
    hub_edges = array(make_edge(entity, document, 0), make_edge(document, entity, 1))
    return (
        _enumerate_edges(memberships.where(col("size") <= size_threshold))
        .select(inline(direct_edges))
        .union(
            memberships.where(col("size") > size_threshold).select(inline(hub_edges))
        )
    )


def compute_degrees(
    mentions: DataFrame, size_threshold: int = SMALL_DOCUMENT_MAX_ENTITIES
) -> DataFrame:
    """Compute the exact degree of each non-isolated entity in the co-occurrence graph.

    Neighbours in small documents are enumerated. Neighbours in large documents are counted once per
    distinct set of large documents, and the count is reused for all entities with that same set.
    """
    memberships, max_size = materialize_with(
        get_shared_memberships(mentions), F.max("size")
    )
    pairs = (
        _enumerate_edges(memberships.where(col("size") <= size_threshold))
        .select("node", "neighbour")
        .distinct()
    )
    if max_size is None or max_size <= size_threshold:
        return pairs.groupBy("node").count().toDF("entity", "network_degree")

    large_docs = memberships.where(col("size") > size_threshold)
    set_hash = struct(
        *(bit_xor(xxhash64(lit(salt), "group")).alias(salt) for salt in ("low", "high"))
    )
    doc_sets = materialize(
        large_docs.groupBy("node").agg(
            set_hash.alias("documents"), count("*").alias("document_count")
        )
    )
    representatives = materialize(
        doc_sets.groupBy("documents").agg(F.min("node").alias("node"))
    )
    set_degrees = (
        _compute_degrees_by_bitmap(large_docs, representatives.select("node"))
        .join(representatives, "node")
        .drop("node")
    )
    large_degrees = lookup_join(doc_sets, set_degrees, ["documents"]).select(
        "node", "count"
    )
    small_only_degrees = (
        _filter_non_cooccurring_pairs(materialize(pairs), large_docs, doc_sets)
        .groupBy("node")
        .count()
    )
    return (
        large_degrees.union(small_only_degrees)
        .groupBy("node")
        .agg(F.sum("count"))
        .toDF("entity", "network_degree")
    )


def _filter_non_cooccurring_pairs(
    pairs: DataFrame, memberships: DataFrame, doc_sets: DataFrame
) -> DataFrame:
    """Return pairs that share no group in ``memberships``, probing from the endpoint with fewer groups."""
    ranked_pairs = pairs
    for endpoint in pairs.columns:
        counts = doc_sets.select(
            col("node").alias(endpoint),
            struct("document_count", "node").alias(f"{endpoint}_rank"),
        )
        ranked_pairs = lookup_join(ranked_pairs, counts, [endpoint])
    probe_node, other_node = (
        select_fn("node_rank", "neighbour_rank")["node"]
        for select_fn in (least, greatest)
    )
    endpoints = ranked_pairs.select(
        "node", "neighbour", probe_node.alias("fewer"), other_node.alias("more")
    )
    candidates = lookup_join(
        endpoints, memberships.select(col("node").alias("fewer"), "group"), ["fewer"]
    )
    matches = lookup_join(
        candidates,
        memberships.select(col("node").alias("more"), "group"),
        ["more", "group"],
        "left_semi",
    )
    return pairs.subtract(matches.select("node", "neighbour"))


def _enumerate_edges(memberships: DataFrame) -> DataFrame:
    neighbours = memberships.select("group", col("node").alias("neighbour"))
    return memberships.join(neighbours, "group").where(col("node") != col("neighbour"))


def _compute_degrees_by_bitmap(
    memberships: DataFrame, query_nodes: DataFrame
) -> DataFrame:
    """Return the neighbour ``count`` of each query node without enumerating pairs in large documents.

    A node's largest document (``home``) contributes only its size. Its other documents are ORed as
    bitmaps of 64 nodes per word, and the bits not set in ``home`` are counted. Nodes are indexed in
    ``home`` order, which keeps the bitmaps of large documents dense.
    """
    sort_columns = ["size", "group", "node"]
    node_index = materialize(
        last_per_key(memberships, ["node"], ["size", "group"])
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("node", "group", "size", monotonically_increasing_id())
        .toDF("node", "home", "home_size", "slot")
    )
    indexed_memberships = materialize(lookup_join(memberships, node_index, ["node"]))
    doc_bitmaps = indexed_memberships.groupBy(
        "group", "size", shiftright("slot", 6).alias("word")
    ).agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
    secondary_memberships = indexed_memberships.where(col("group") != col("home"))
    query_memberships = secondary_memberships.join(
        query_nodes, "node", "left_semi"
    ).select("group", "size", "node", "home")
    neighbour_bitmaps = (
        grid_join(query_memberships, doc_bitmaps, ["group"], "size")
        .groupBy("node", "home", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    primary_bitmaps = doc_bitmaps.select(
        col("group").alias("home"), "word", col("bits").alias("home_bits")
    )
    secondary_only_bits = col("bits").bitwiseAND(
        bitwise_not(coalesce("home_bits", lit(0)))
    )
    secondary_counts = lookup_join(
        neighbour_bitmaps, primary_bitmaps, ["home", "word"], "left"
    ).select("node", bit_count(secondary_only_bits).alias("count"))
    primary_counts = node_index.join(query_nodes, "node", "left_semi").select(
        "node", (col("home_size") - 1).alias("count")
    )
    return (
        primary_counts.unionByName(secondary_counts)
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )


def profiles(
    mentions: DataFrame, complaints: DataFrame, sanctioned_names: DataFrame
) -> DataFrame:
    """Build one profile per mentioned entity: activity, network degree, sanctions status and complaints."""
    activity = (
        dated(mentions)
        .groupBy("entity")
        .agg(
            F.min("timestamp_ms").alias("first_seen_ms"),
            F.max("timestamp_ms").alias("last_seen_ms"),
            count("*").alias("mention_count"),
        )
    )
    complaint_stats = complaints.groupBy(col("company").alias("entity")).agg(
        count("*").alias("complaint_count"),
        avg(coalesce("severity_score", lit(0.0))).alias("average_complaint_severity"),
    )
    return (
        flag_sanctioned(
            activity.join(compute_degrees(mentions), "entity", "left"), sanctioned_names
        )
        .withColumnRenamed("is_listed", "is_sanctioned")
        .join(complaint_stats, "entity", "left")
        .fillna(0, ["network_degree", "complaint_count", "average_complaint_severity"])
    )


def find_entity_components(
    mentions: DataFrame, sanctioned_names: DataFrame
) -> DataFrame:
    """Find each entity's connected component in the co-occurrence graph, labelled by its minimum node."""
    return add_component_aggregates(
        build_entity_nodes(mentions, sanctioned_names),
        build_memberships(mentions),
        F.min("node").alias("component"),
        count("*").alias("component_size"),
        count_if("is_listed").alias("listed_count"),
    ).withColumnRenamed("node", "entity")


def find_identity_clusters(entity_updates: DataFrame) -> DataFrame:
    """Cluster entity IDs that are transitively linked by shared names or aliases in any record version."""
    records = entity_updates.where(col("entity_id").isNotNull()).withColumnRenamed(
        "entity_id", "node"
    )
    names = records.select("node", explode(names_and_aliases()).alias("name"))
    return add_component_aggregates(
        records.groupBy("node").agg(
            bool_or(col("entity_type").eqNullSafe(SANCTIONED)).alias("is_listed")
        ),
        names.select("node", trim_and_lowercase_name("name").alias("group")).where(
            col("group") != ""
        ),
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        bool_or("is_listed").alias("has_sanctioned"),
    ).withColumnRenamed("node", "entity_id")


def add_component_aggregates(
    nodes: DataFrame, memberships: DataFrame, *aggregates: Column
) -> DataFrame:
    """Attach connected-component aggregates to each node. An isolated node forms its own component."""
    components = nodes.join(
        graph.find_connected_components(memberships), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    components = materialize(components)
    return lookup_join(
        components.select("root", "node"),
        components.groupBy("root").agg(*aggregates),
        ["root"],
    ).drop("root")


def compute_sanction_distances(
    mentions: DataFrame,
    sanctioned_names: DataFrame,
    size_threshold: int = SMALL_DOCUMENT_MAX_ENTITIES,
) -> DataFrame:
    """Find each entity's nearest sanctioned entity and hop distance, breaking ties by ascending name."""
    entities = build_entity_nodes(mentions, sanctioned_names).withColumns(
        {"entity": col("node"), "node": entity_node("node")}
    )
    seeds = entities.where("is_listed").select(
        "node",
        struct(lit(0).alias("hops"), col("entity").alias("nearest_listed")).alias(
            "label"
        ),
    )
    next_label = struct(
        (col("label.hops") + col("hops")).alias("hops"), "label.nearest_listed"
    )
    labels = graph.propagate_min_labels(
        build_edges(mentions, size_threshold).distinct(), seeds, next_label
    )
    return entities.join(labels, "node", "left").select(
        "entity", "label.hops", "label.nearest_listed"
    )


def propagate_risk(
    mentions: DataFrame,
    sanctioned_names: DataFrame,
    smoothing_factor: float = 0.5,
    tolerance: float = 5e-5,
) -> DataFrame:
    """Iteratively blend each entity's base risk with its neighbours' risk until convergence."""
    base_risk = (
        when(col("is_listed"), LISTED_RISK).otherwise(UNLISTED_RISK).alias("base")
    )
    nodes = build_entity_nodes(mentions, sanctioned_names).select("node", base_risk)
    smoothed = graph.smooth_over_neighbours(
        materialize(get_shared_memberships(mentions)),
        nodes,
        smoothing_factor,
        tolerance,
    )
    # Clamp to the range of the two base risks: the last iteration may overshoot it within the tolerance.
    clamped_risk = least(
        greatest(coalesce("value", "base"), lit(UNLISTED_RISK)), lit(LISTED_RISK)
    )
    return nodes.join(smoothed, "node", "left").select(
        col("node").alias("entity"),
        col("base").alias("base_risk"),
        clamped_risk.alias("network_risk"),
    )


def trace_funds(payments: DataFrame, entity_updates: DataFrame) -> DataFrame:
    """Find the earliest time funds from a sanctioned party could have reached each other party via transfers."""
    transfers = (
        payments.where((col("transaction_type") == "TRANSFER") & (col("amount") > 0))
        .select(
            col("sender_id").alias("node"),
            col("receiver_id").alias("neighbour"),
            event_ms().alias("sent_ms"),
        )
        .dropna()
    )
    seeds = (
        filter_sanctioned(entity_updates)
        .select(col("entity_id").alias("node"))
        .dropna()
        .distinct()
    )
    min_timestamp = lit(-(2**63))
    arrival_times = graph.propagate_min_labels(
        transfers,
        seeds.withColumn("label", min_timestamp),
        when(col("sent_ms") > col("label"), col("sent_ms")),
    )
    direct_receivers = (
        lookup_join(transfers, seeds, ["node"], "left_semi")
        .select(col("neighbour").alias("node"))
        .distinct()
    )
    return (
        arrival_times.where(col("label") > min_timestamp)
        .join(direct_receivers.withColumn("is_direct", lit(True)), "node", "left")
        .select(
            col("node").alias("party_id"), col("label").alias("reached_ms"), "is_direct"
        )
        .fillna(False)
    )
