"""Persisted tables for the co-occurrence network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchglass.operators import growth
from watchglass.operators.relations import PAIR_KEY
from watchglass.operators.skew import materialize_if_large, file_backed_lookup_join
from watchglass.sinks.keyed import KeyedTable

RELATIONS_SCHEMA = """source_entity string, target_entity string, occurrence_count bigint, document_count bigint,
    first_seen_ms bigint, last_seen_ms bigint"""
ENTITIES_SCHEMA = "entity string, source_total bigint, network_degree bigint"


class NetworkTables:
    """Cumulative relation counts, plus each mentioned entity's degree and total occurrences as a source.

    Strength is computed on read as the ratio of two stored counts, so a daily update need not rewrite
    a source's other relations.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.relations = KeyedTable(
            spark,
            f"{out}/relation_counts",
            RELATIONS_SCHEMA,
            PAIR_KEY,
            growth.add_relations,
        )
        self.entities = KeyedTable(
            spark,
            f"{out}/network_entities",
            ENTITIES_SCHEMA,
            ["entity"],
            growth.add_entities,
        )

    def add(self, increments_df: DataFrame, batch_id: int) -> dict[str, int]:
        """Upsert a materialized batch from ``growth.news``. Idempotent per ``batch_id``.

        Entities are written last, which marks the batch as complete.
        """
        relation_count = self.relations.upsert(
            growth.compute_relation_increments(increments_df), batch_id
        )
        return {
            "relations": relation_count,
            "entities": self.entities.upsert(
                growth.compute_entity_increments(increments_df), batch_id
            ),
        }

    def read(self) -> DataFrame:
        """Return each relation with its strength and source and target degrees, as of the last complete batch."""
        next_batch_id = self.entities.next_batch()
        entities_df = materialize_if_large(self.entities.read(before=next_batch_id))
        relations_df = self.relations.read(before=next_batch_id)
        for role in ("source", "target"):
            lookup_df = entities_df.toDF(
                f"{role}_entity", f"{role}_total", f"{role}_degree"
            )
            relations_df = file_backed_lookup_join(
                relations_df, lookup_df, [f"{role}_entity"]
            )
        return relations_df.select(
            *PAIR_KEY,
            "occurrence_count",
            "document_count",
            (col("occurrence_count") / col("source_total")).alias("strength"),
            "first_seen_ms",
            "last_seen_ms",
            "source_degree",
            "target_degree",
        )
