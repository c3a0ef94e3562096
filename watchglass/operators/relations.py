"""Co-occurrence relations between entities mentioned in the same document on the same day.

Relations are directed from the earlier mention to the later one. To avoid self-joining a large document
in a single task, it is split into tiles and cross-tile pairs are distributed with a grid join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    getbit,
    length,
    lit,
    sequence,
    struct,
)

from watchglass.functions.times import DAY, floor_to
from watchglass.operators.mentions import dated
from watchglass.operators.ordering import last_per_key, ordered_scan, row_count
from watchglass.operators.skew import (
    grid_join,
    lookup_join,
    estimate_shuffle_partitions,
)
from watchglass.operators.windows import aggregate_tumbling_windows
from watchglass.scratch import materialize, materialize_with

RELATION_TYPE = "CO_OCCURRENCE"
DOCUMENT_KEY = ["source_id", "window_start_ms"]
PAIR_KEY = ["source_entity", "target_entity"]
TILE_ROWS = 256


def filter_document_mentions(mentions: DataFrame) -> DataFrame:
    """Return mentions that have an entity, a timestamp and a document ID."""
    return dated(mentions).where(col("source_id") != "")


def _place() -> Column:
    return struct("timestamp_ms", "char_pos", "msg_id")


def build_mention_pairs(mentions: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Build one raw relation per pair of mentions. The output is quadratic in document size."""
    tiled, large_doc_mentions = _assign_tiles(mentions, tile_rows)
    pairs = _join_within_tiles(tiled, ["msg_id", "entity"])
    if large_doc_mentions is not None:
        pairs = pairs.unionByName(
            _join_across_halves(
                _assign_halves(large_doc_mentions, tile_rows), ["msg_id", "entity"]
            )
        )
    return _to_relations(
        pairs.select("source_msg_id", "target_msg_id", *PAIR_KEY, *DOCUMENT_KEY)
    )


def count_mention_pairs(mentions: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return partial mention-pair counts (``pairs``) per document and entity pair, for the caller to sum.

    Cross-tile pairs are counted by multiplying the entities' mention counts rather than by enumeration.
    """
    tiled, large_doc_mentions = _assign_tiles(mentions, tile_rows)
    pair_counts = _join_within_tiles(tiled, ["entity"]).withColumn("pairs", lit(1))
    if large_doc_mentions is not None:
        halves = (
            _assign_halves(large_doc_mentions, tile_rows)
            .groupBy(*DOCUMENT_KEY, "half_rows", "stretch", "is_later", "entity")
            .count()
        )
        product = (col("source_count") * col("target_count")).alias("pairs")
        pair_counts = pair_counts.unionByName(
            _join_across_halves(halves, ["entity", "count"]).select(
                *DOCUMENT_KEY, *PAIR_KEY, product
            )
        )
    return pair_counts


def build_weighted_relations(
    mentions: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute co-occurrence counts and duration per entity pair. Strengths sum to 1 per source entity."""
    relations = materialize(
        count_mention_pairs(mentions, tile_rows)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("pairs").alias("occurrence_count"),
            count_distinct("source_id").alias("document_count"),
            F.min("window_start_ms").alias("first_seen_ms"),
            (F.max("window_start_ms") + DAY).alias("last_seen_ms"),
        )
    )
    totals = relations.groupBy("source_entity").agg(
        F.sum("occurrence_count").alias("source_total")
    )
    return lookup_join(relations, totals, ["source_entity"]).select(
        *PAIR_KEY,
        "occurrence_count",
        "document_count",
        (col("occurrence_count") / col("source_total")).alias("strength"),
        "first_seen_ms",
        "last_seen_ms",
        (col("last_seen_ms") - col("first_seen_ms")).alias("duration_ms"),
    )


def compute_entity_extents(mentions: DataFrame) -> DataFrame:
    """Compute each entity's first and last mention position per document. Supports streaming."""
    return aggregate_tumbling_windows(
        mentions,
        ["source_id", "entity"],
        F.min(_place()).alias("first"),
        F.max(_place()).alias("last"),
    )


def build_daily_relations(extents: DataFrame) -> DataFrame:
    """Build one relation per document and entity pair where the source's first mention precedes the target's last."""
    doc_sizes = extents.groupBy(*DOCUMENT_KEY).agg(count("*").alias("entities"))
    extents_with_size = lookup_join(extents, doc_sizes, DOCUMENT_KEY)
    sources = extents_with_size.select(
        *DOCUMENT_KEY, "entities", col("entity").alias("source_entity"), "first"
    )
    targets = extents_with_size.select(
        *DOCUMENT_KEY, "entities", col("entity").alias("target_entity"), "last"
    )
    pairs = grid_join(sources, targets, DOCUMENT_KEY, "entities").where(
        col("first") < col("last")
    )
    return _to_relations(pairs.select(*PAIR_KEY, *DOCUMENT_KEY)).withColumns(
        {"row_key": concat_ws(":", *PAIR_KEY), "occurrence_count": lit(1).cast("long")}
    )


def merge_relations(rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest relation per entity pair, breaking ties by the highest document ID."""
    return last_per_key(rows, PAIR_KEY, ["first_seen_ms", "contexts"])


def _to_relations(pairs: DataFrame) -> DataFrame:
    """Convert per-document pairs to relations with strength 1.0 that span the document's daily window."""
    return pairs.withColumns(
        {
            "relation_type": lit(RELATION_TYPE),
            "strength": lit(1.0),
            "first_seen_ms": col("window_start_ms"),
            "last_seen_ms": col("window_start_ms") + DAY,
            "contexts": col("source_id"),
        }
    ).drop(*DOCUMENT_KEY)


def _assign_tiles(
    mentions: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return all mentions with their ``tile``, and the subset from multi-tile documents (``None`` if empty)."""
    window_start = floor_to(col("timestamp_ms"), DAY).alias("window_start_ms")
    doc_mentions = filter_document_mentions(mentions).select(
        "source_id", window_start, "entity", "msg_id", _place().alias("place")
    )
    tile_counts = doc_mentions.groupBy(*DOCUMENT_KEY).agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    large_docs, large_doc_count = materialize_with(
        tile_counts.where(col("tiles") > 1), count("*")
    )
    if not large_doc_count:
        return doc_mentions.withColumn("tile", lit(0)), None
    joined = lookup_join(doc_mentions, large_docs, DOCUMENT_KEY, "left")
    ranked = (
        ordered_scan(joined.where(col("tiles").isNotNull()), DOCUMENT_KEY, ["place"])
        .before(rank=row_count())
        .rows()
    )
    large_doc_mentions = materialize(
        ranked.withColumn("tile", floor(col("rank") / tile_rows)).drop("rank")
    )
    return (
        joined.where(col("tiles").isNull())
        .withColumn("tile", lit(0))
        .unionByName(large_doc_mentions),
        large_doc_mentions,
    )


def _prefix_columns(
    rows: DataFrame, prefix: str, keys: list[str], columns: list[str]
) -> DataFrame:
    return rows.select(
        *keys, *(col(name).alias(f"{prefix}_{name}") for name in columns)
    )


def _join_within_tiles(tiled: DataFrame, columns: list[str]) -> DataFrame:
    join_keys = [*DOCUMENT_KEY, "tile"]
    # Set the partition count explicitly: Spark would size it for the join's input, not its much larger output.
    tiled = tiled.repartition(estimate_shuffle_partitions(tiled), *join_keys)
    sources, targets = (
        _prefix_columns(tiled, prefix, join_keys, [*columns, "place"])
        for prefix in ("source", "target")
    )
    pairs = sources.join(targets.hint("merge"), join_keys)
    return pairs.where(col("source_place") < col("target_place")).drop(
        "tile", "source_place", "target_place"
    )


def _assign_halves(large_doc_mentions: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each mention to one half of each enclosing range (``stretch``) of 2, 4, 8, ... tiles.

    Two mentions in different tiles fall in opposite halves of exactly one range.
    """
    tiles_per_half = expr("shiftleft(1L, level)")
    return (
        large_doc_mentions.withColumn(
            "level", explode(sequence(lit(0), length(F.bin(col("tiles") - 1)) - 1))
        )
        .withColumn("half_rows", tiles_per_half * tile_rows)
        .withColumn("stretch", expr("shiftright(tile, level + 1)"))
        .withColumn("is_later", getbit("tile", "level") == 1)
    )


def _join_across_halves(halves: DataFrame, columns: list[str]) -> DataFrame:
    join_keys = [*DOCUMENT_KEY, "stretch"]
    sources = _prefix_columns(
        halves.where(~col("is_later")), "source", [*join_keys, "half_rows"], columns
    )
    targets = _prefix_columns(
        halves.where("is_later"), "target", [*join_keys, "half_rows"], columns
    )
    return grid_join(sources, targets, join_keys, "half_rows").drop(
        "stretch", "half_rows"
    )
