"""Persisted entity dimension and lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchglass.operators import entities
from watchglass.sinks.keyed import KeyedTable

DIMENSION_SCHEMA = """entity_id string, dimension string, entity_name string, jurisdiction string, first_seen_date string,
    risk_level string, is_sanctioned boolean, detail struct<updated_ms: bigint, msg_id: bigint, text: string>,
    source_name string, updated_ms bigint, msg_id bigint"""
LOOKUP_SCHEMA = """entity_id string, entity_name string, entity_type string, source_name string, updated_ms bigint,
    expires_ms bigint, msg_id bigint"""
NAMES_SCHEMA = "name_lc string, entity_id string, first_listed_ms bigint"


class EntityTables:
    """The entity dimension tables, sanctions lookup and sanctioned name set stored under ``out``."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.dimensions = {
            name: KeyedTable(
                spark,
                f"{out}/{name}",
                DIMENSION_SCHEMA,
                ["entity_id"],
                entities.merge_dimension,
            )
            for name in entities.DIMENSION_TABLES.values()
        }
        self.lookup = KeyedTable(
            spark,
            f"{out}/sanctioned_lookup",
            LOOKUP_SCHEMA,
            ["entity_id"],
            entities.merge_lookup,
        )
        self.names = KeyedTable(
            spark,
            f"{out}/sanctioned_names",
            NAMES_SCHEMA,
            ["name_lc", "entity_id"],
            entities.merge_names,
        )

    def read_dimensions(self) -> DataFrame:
        return reduce(
            DataFrame.union, (table.read() for table in self.dimensions.values())
        ).select(
            "dimension",
            "entity_id",
            "entity_name",
            "jurisdiction",
            "first_seen_date",
            "risk_level",
            "is_sanctioned",
            col("detail.text").alias("sanctions_detail"),
            "source_name",
            "updated_ms",
        )

    def read_lookup(self, now_ms: int) -> DataFrame:
        """Return the lookup records that have not expired as of ``now_ms``."""
        return self.lookup.read().where(col("expires_ms") >= now_ms).drop("msg_id")

    def read_names(self) -> DataFrame:
        return entities.build_name_set(self.names.read())
