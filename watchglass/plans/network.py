"""Queries for entity relations and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs import dimensions
from watchglass.operators import communities, network, relations
from watchglass.plans.inputs import load_sanctioned_names, replay, table


def co_occurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unaggregated relation for each pair of mentions in the same document on the same day."""
    return relations.build_mention_pairs(table(spark, data_dir, "mentions"))


def relation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate co-occurrences into one relation per entity pair, with its strength and duration."""
    return relations.build_weighted_relations(table(spark, data_dir, "mentions"))


def relation_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the relation dimension from the mention stream, keeping the latest record for each entity pair."""
    return replay(dimensions.update_relations, spark, data_dir, "mentions").rows


def live_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network's relations, strengths and node degrees from the mention stream in daily increments."""
    return replay(dimensions.update_network, spark, data_dir, "mentions").rows


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per mentioned entity: activity, network degree, sanctions status and complaints."""
    mentions = table(spark, data_dir, "mentions")
    complaints = table(spark, data_dir, "complaints")
    return network.profiles(
        mentions, complaints, load_sanctioned_names(spark, data_dir)
    )


def entity_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-occurrence network and count the sanctioned entities in each."""
    return network.find_entity_components(
        table(spark, data_dir, "mentions"), load_sanctioned_names(spark, data_dir)
    )


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the co-occurrence network into densely connected communities small enough to review."""
    return communities.detect_communities(table(spark, data_dir, "mentions"))


def sanction_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's hop count to the nearest sanctioned entity in the co-occurrence network."""
    return network.compute_sanction_distances(
        table(spark, data_dir, "mentions"), load_sanctioned_names(spark, data_dir)
    )


def network_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate sanctions risk through the weighted co-occurrence network."""
    return network.propagate_risk(
        table(spark, data_dir, "mentions"), load_sanctioned_names(spark, data_dir)
    )


def entity_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entity records by shared names or aliases to find other IDs used by sanctioned parties."""
    return network.find_identity_clusters(table(spark, data_dir, "entity_updates"))


def sanctioned_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all parties reachable from a sanctioned party through a time-ordered chain of transfers."""
    return network.trace_funds(
        table(spark, data_dir, "payments"), table(spark, data_dir, "entity_updates")
    )
