"""Dimension tables, version history and entity resolution built from the entity update feed.

The ``merge_*`` functions reduce rows to one per key and accept their own output as input. They are
idempotent, and their results do not depend on row order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    left,
    lit,
    lower,
    max_by,
    posexplode,
    sha2,
    struct,
    transform,
    when,
)

from watchglass.functions.entity_types import GENERIC, SANCTIONED
from watchglass.functions.names import names_and_aliases, normal_name
from watchglass.functions.times import DAY, ingest_ms, time_text
from watchglass.operators.ordering import (
    running_max,
    last_per_key,
    running_min,
    ordered_scan,
    row_count,
)
from watchglass.operators.skew import lookup_join
from watchglass.schemas import INGEST_ORDER
from watchglass.scratch import materialize

# Target dimension table for each entity type.
DIMENSION_TABLES = {
    "FINANCIAL_INSTITUTION": "financial_institutions",
    "INDIVIDUAL": "individuals",
    "SANCTIONED_ENTITY": "sanctioned_entities",
}
LOOKUP_TTL_MS = 90 * DAY
TRACKED_FIELDS = (
    "entity_name",
    "entity_type",
    "risk_level",
    "jurisdiction",
    "is_sanctioned",
)


def filter_sanctioned(updates: DataFrame) -> DataFrame:
    return updates.where(col("entity_type") == SANCTIONED)


def listings(updates: DataFrame) -> DataFrame:
    """Return the updates eligible for the sanctions lookup: sanctioned entities with a non-null ID and name."""
    return filter_sanctioned(updates).where(
        col("entity_id").isNotNull() & col("entity_name").isNotNull()
    )


def route_to_dimensions(updates: DataFrame) -> DataFrame:
    """Return the updates that map to a ``dimension``, setting ``reason`` if a required field is missing."""
    entity_type = col("entity_type")
    is_listing = entity_type == SANCTIONED
    required_if = {
        **dict.fromkeys(
            ("entity_id", "entity_name", "jurisdiction", "first_seen_date"), lit(True)
        ),
        "sanctions_detail": is_listing,
        "source_name": is_listing,
        "risk_level": ~is_listing,
    }
    errors = (
        when(is_required & col(name).isNull(), f"no {name}")
        for name, is_required in required_if.items()
    )
    targets = (
        when(entity_type == name, dimension)
        for name, dimension in DIMENSION_TABLES.items()
    )
    return updates.where(entity_type.isin(*DIMENSION_TABLES)).withColumns(
        {"dimension": coalesce(*targets), "reason": coalesce(*errors)}
    )


def to_dimension_rows(routed: DataFrame) -> DataFrame:
    """Convert valid updates to dimension rows.

    ``detail`` has its own timestamp because it can be carried forward after its row is superseded.
    """
    is_listing = col("entity_type") == SANCTIONED
    updated_ms = ingest_ms().alias("updated_ms")
    detail = struct(updated_ms, "msg_id", col("sanctions_detail").alias("text"))
    return routed.where(col("reason").isNull()).select(
        "dimension",
        "entity_id",
        "entity_name",
        "jurisdiction",
        "first_seen_date",
        when(~is_listing, col("risk_level")).alias("risk_level"),
        when(~is_listing, coalesce("is_sanctioned", lit(False))).alias("is_sanctioned"),
        when(col("sanctions_detail").isNotNull(), detail).alias("detail"),
        when(is_listing, col("source_name")).alias("source_name"),
        updated_ms,
        "msg_id",
    )


def merge_dimension(rows: DataFrame) -> DataFrame:
    """Return the latest row per entity, with the latest non-null sanctions detail from any of its rows."""
    values = struct(
        *(name for name in rows.columns if name not in ("entity_id", "detail"))
    )
    merged = rows.groupBy("entity_id").agg(
        max_by(values, struct("updated_ms", "msg_id")).alias("last"),
        F.max("detail").alias("detail"),
    )
    return merged.select("entity_id", "last.*", "detail")


def to_lookup_rows(updates: DataFrame, lifetime_ms: int = LOOKUP_TTL_MS) -> DataFrame:
    """Convert sanctions listings to lookup rows. Each listing refreshes its entity's TTL."""
    return listings(updates).select(
        "entity_id",
        "entity_name",
        "entity_type",
        "source_name",
        ingest_ms().alias("updated_ms"),
        (ingest_ms() + lifetime_ms).alias("expires_ms"),
        "msg_id",
    )


def merge_lookup(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["entity_id"], ["updated_ms", "msg_id"])


def to_name_rows(updates: DataFrame) -> DataFrame:
    """Convert sanctioned entity updates to name set rows, keyed by lowercased name and entity ID."""
    named_updates = filter_sanctioned(updates).where(col("entity_name").isNotNull())
    return named_updates.select(
        lower("entity_name").alias("name_lc"),
        "entity_id",
        ingest_ms().alias("first_listed_ms"),
    )


def merge_names(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name_lc", "entity_id").agg(
        F.min("first_listed_ms").alias("first_listed_ms")
    )


def build_name_set(merged: DataFrame) -> DataFrame:
    """Return the earliest listing time and entity count for each sanctioned name."""
    return merged.groupBy("name_lc").agg(
        F.min("first_listed_ms").alias("first_listed_ms"),
        F.count("entity_id").alias("entity_count"),
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per change to an entity's tracked fields, with its validity interval."""
    states = updates.where(col("entity_id").isNotNull()).select(
        "entity_id",
        ingest_ms().alias("valid_from_ms"),
        "msg_id",
        struct(*TRACKED_FIELDS).alias("state"),
    )
    versions = (
        ordered_scan(states, ["entity_id"], ["valid_from_ms", "msg_id"])
        .before(previous=running_max(struct("valid_from_ms", "msg_id", "state")))
        .where(~col("state").eqNullSafe(col("previous.state")))
        .before(earlier=row_count())
        .after(valid_to_ms=running_min(col("valid_from_ms")))
        .rows()
    )
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    return versions.select(
        "entity_id", version_no, "state.*", "valid_from_ms", "valid_to_ms"
    )


def resolve_mentions(mentions: DataFrame, updates: DataFrame) -> DataFrame:
    """Match each ``entity`` against current entity names, falling back to aliases.

    Adds ``match_kind``, ``candidate_count`` and ``entity_id``, which is null unless there is exactly one candidate.
    """

    def aggregate_candidates(kind: str, condition: Column) -> Column:
        count = count_if(condition)
        resolved_id = when(count == 1, F.min(when(condition, col("entity_id"))))
        return when(
            count > 0,
            struct(
                lit(kind).alias("kind"),
                count.alias("count"),
                resolved_id.alias("entity_id"),
            ),
        )

    best_match = coalesce(
        aggregate_candidates("NAME", col("place") == 0),
        aggregate_candidates("ALIAS", col("place") > 0),
    )
    name_index = materialize(
        _get_current_names(updates).groupBy("name").agg(best_match.alias("best"))
    )
    return lookup_join(
        mentions.withColumn("name", normal_name("entity")), name_index, ["name"], "left"
    ).select(
        *mentions.columns,
        coalesce("best.kind", lit("NONE")).alias("match_kind"),
        coalesce("best.count", lit(0)).alias("candidate_count"),
        "best.entity_id",
    )


def build_draft_entities(mentions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an unassessed draft record for each mentioned name that matches no current entity name or alias.

    Name and type come from the earliest mention, with undated mentions sorted last. ``first_seen_date`` is
    null if no mention is dated. The ID is a hash of the normalised name, so it is stable across reruns.
    """
    timestamp = when(col("timestamp_ms") > 0, col("timestamp_ms"))
    first_mention = F.min(
        struct(
            timestamp.isNull(),
            timestamp.alias("timestamp_ms"),
            "msg_id",
            "entity",
            "entity_type",
        )
    )
    spellings = mentions.groupBy("entity").agg(
        first_mention.alias("first"), F.count("*").alias("n")
    )
    names = spellings.groupBy(normal_name("entity").alias("name")).agg(
        F.min("first").alias("first"), F.sum("n").alias("mention_count")
    )
    unmatched_names = names.where(col("name") != "").join(
        _get_current_names(updates).select("name").distinct(), "name", "left_anti"
    )
    return unmatched_names.select(
        sha2("name", 256).alias("entity_id"),
        col("first.entity").alias("entity_name"),
        coalesce("first.entity_type", lit(GENERIC)).alias("entity_type"),
        lit("MEDIUM").alias("risk_level"),
        lit("").alias("jurisdiction"),
        left(time_text(col("first.timestamp_ms")), lit(10)).alias("first_seen_date"),
        lit(False).alias("is_sanctioned"),
        "mention_count",
    )


def get_current_records(updates: DataFrame, *fields: str) -> DataFrame:
    """Return ``entity_id`` and the given fields from each entity's latest record."""
    records = updates.select("entity_id", *fields, *INGEST_ORDER).dropna(
        subset="entity_id"
    )
    return last_per_key(records, ["entity_id"], INGEST_ORDER).drop(*INGEST_ORDER)


def _get_current_names(updates: DataFrame) -> DataFrame:
    """Return the distinct normalised names in each entity's latest record; ``place`` 0 is the primary name."""
    distinct_names = array_distinct(transform(names_and_aliases(), normal_name))
    return (
        get_current_records(updates, "entity_name", "aliases")
        .select("entity_id", posexplode(distinct_names).alias("place", "name"))
        .where(col("name") != "")
    )
