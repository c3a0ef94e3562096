"""Continuous retention periods of entities in the sanctions lookup, where each listing refreshes the TTL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from watchglass.functions.times import floor_to
from watchglass.operators.entities import LOOKUP_TTL_MS, to_lookup_rows

RETENTION_PERIOD_SCHEMA = """entity_id string, added_ms bigint, entity_name string, source_name string, listing_count bigint,
    expires_ms bigint, msg_id bigint"""


def to_retention_periods(
    updates: DataFrame, lifetime_ms: int = LOOKUP_TTL_MS
) -> DataFrame:
    """Convert each listing to its own retention period."""
    return to_lookup_rows(updates, lifetime_ms).selectExpr(
        "entity_id",
        "updated_ms AS added_ms",
        "entity_name",
        "source_name",
        "1L AS listing_count",
        "expires_ms",
        "msg_id",
    )


def merge_stays(stays: DataFrame, lifetime_ms: int = LOOKUP_TTL_MS) -> DataFrame:
    """Merge each entity's overlapping or adjacent retention periods. Can be reapplied to its own output.

    Periods that start in the same TTL-sized bucket always overlap. They are pre-aggregated before the
    shuffle, leaving a few rows per entity per year regardless of how often it is listed.
    """
    bucketed = _merge_periods(stays, floor_to(col("added_ms"), lifetime_ms))
    window = Window.partitionBy("entity_id").orderBy("added_ms")
    max_prior_expiry = F.max("expires_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = bucketed.withColumn(
        "follows_gap", col("added_ms") > max_prior_expiry
    )
    return _merge_periods(with_gap_flag, count_if("follows_gap").over(window))


def _merge_periods(stays: DataFrame, period_key: Column) -> DataFrame:
    latest_listing = F.max(
        struct("expires_ms", "msg_id", "entity_name", "source_name")
    ).alias("last")
    return (
        stays.withColumn("stay", period_key)
        .groupBy("entity_id", "stay")
        .agg(
            F.min("added_ms").alias("added_ms"),
            F.sum("listing_count").alias("listing_count"),
            latest_listing,
        )
        .select("entity_id", "added_ms", "listing_count", "last.*")
    )
