"""Incremental updates to the co-occurrence network from closed daily windows.

Occurrence counts are additive. Documents and partners count only when first seen and are deduplicated
using Spark's streaming state, so adding a day does not reread earlier days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from watchglass.functions.times import DAY
from watchglass.operators.relations import PAIR_KEY, count_mention_pairs

# Depending on ``kind``, a row is a mentioned entity, a pair with its occurrence count, or a pair and one of its documents.
OBSERVATION_SCHEMA = """kind string, source_entity string, target_entity string, source_id string, occurrence_count bigint,
    first_seen_ms bigint, last_seen_ms bigint"""


def sightings(mentions: DataFrame) -> DataFrame:
    """Aggregate complete days of timestamped mentions into ``OBSERVATION_SCHEMA`` rows.

    Each entity and pair is emitted once, even for hot keys.
    """
    pairs = (
        count_mention_pairs(mentions)
        .groupingSets([PAIR_KEY, [*PAIR_KEY, "source_id"]], *PAIR_KEY, "source_id")
        .agg(
            F.sum("pairs").alias("occurrence_count"),
            F.min("window_start_ms").alias("first_seen_ms"),
            (F.max("window_start_ms") + DAY).alias("last_seen_ms"),
        )
    )
    entities = mentions.select(
        lit("entity").alias("kind"), col("entity").alias("source_entity")
    ).distinct()
    kind = when(col("source_id").isNull(), "pair").otherwise("document")
    return pairs.withColumn("kind", kind).unionByName(
        entities, allowMissingColumns=True
    )


def news(seen: DataFrame) -> DataFrame:
    """Deduplicate documents per pair in an observation stream and add a ``partners`` row per new undirected pair."""
    documents = seen.where(_is_kind("document")).select("kind", "source_id", *PAIR_KEY)
    undirected_key = least(*PAIR_KEY).alias(PAIR_KEY[0]), greatest(*PAIR_KEY).alias(
        PAIR_KEY[1]
    )
    partners = seen.where(
        _is_kind("pair") & (col(PAIR_KEY[0]) != col(PAIR_KEY[1]))
    ).select(*undirected_key)
    streams = (
        seen.where(~_is_kind("document")),
        documents.dropDuplicates(["source_id", *PAIR_KEY]),
        partners.dropDuplicates().withColumn("kind", lit("partners")),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    ).drop("source_id")


def compute_relation_increments(new_observations: DataFrame) -> DataFrame:
    counts = {
        "occurrence_count": zeroifnull("occurrence_count"),
        "document_count": _is_kind("document").cast("long"),
    }
    return (
        new_observations.where(_is_kind("pair") | _is_kind("document"))
        .withColumns(counts)
        .drop("kind")
    )


def compute_entity_increments(new_observations: DataFrame) -> DataFrame:
    affected_entities = when(_is_kind("partners"), array(*PAIR_KEY)).otherwise(
        array(PAIR_KEY[0])
    )
    return new_observations.where(~_is_kind("document")).select(
        explode(affected_entities).alias("entity"),
        zeroifnull("occurrence_count").alias("source_total"),
        _is_kind("partners").cast("long").alias("network_degree"),
    )


def add_relations(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("occurrence_count", "document_count")),
        F.min("first_seen_ms").alias("first_seen_ms"),
        F.max("last_seen_ms").alias("last_seen_ms"),
    )


def add_entities(rows: DataFrame) -> DataFrame:
    return rows.groupBy("entity").agg(
        *(F.sum(name).alias(name) for name in ("source_total", "network_degree"))
    )


def _is_kind(kind: str) -> Column:
    return col("kind") == kind
