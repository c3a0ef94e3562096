"""A fixed-size, mergeable summary of the most mentioned entities (Misra and Gries, 1982).

A summary is a table of ``(entity, weight)`` with at most ``capacity`` entities. Given N mentions, a weight
underestimates the entity's true count by at most N / (capacity + 1). The row with a null entity stores N.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

SUMMARY_SCHEMA = "entity string, weight bigint"
SUMMARY_CAPACITY = 2000


def update_summary(
    mentions: DataFrame,
    previous_summary: DataFrame | None = None,
    capacity: int = SUMMARY_CAPACITY,
) -> DataFrame:
    """Merge mentions into ``previous_summary``. Each task emits only a partial summary of its partition."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("entity", pa.string()), ("weight", pa.int64())])
        summary, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            counts = pa.table(batch["entity"].value_counts().flatten(), schema=schema)
            merged = (
                pa.concat_tables([summary, counts])
                .group_by("entity", use_threads=False)
                .aggregate([("weight", "sum")])
            )
            weights = merged["weight_sum"]
            if len(weights) > capacity:
                weights = pc.subtract(weights, weights.sort("descending")[capacity])
            summary = pa.table([merged["entity"], weights], schema=schema).filter(
                pc.greater(weights, 0)
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    partial_summaries = (
        mentions.select("entity")
        .dropna()
        .mapInArrow(summarize_partition, SUMMARY_SCHEMA)
    )
    if previous_summary is not None:
        partial_summaries = partial_summaries.unionByName(previous_summary)
    # The total row always sorts first, so the cutoff weight is the last of the top capacity + 2 rows.
    top_entities = (
        partial_summaries.groupBy("entity")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), asc_nulls_first("entity"))
        .limit(capacity + 2)
    )
    cutoff = when(count("*") > capacity + 1, F.min("weight")).otherwise(0)
    return (
        top_entities.agg(
            collect_list(struct("entity", "weight")).alias("rows"),
            cutoff.alias("cut_off"),
        )
        .select(inline("rows"), "cut_off")
        .select(
            "entity",
            (col("weight") - nvl2("entity", "cut_off", lit(0))).alias("weight"),
        )
        .where(col("weight") > 0)
    )


def find_heavy_hitters(
    summary: DataFrame, min_share: float = 0.005, capacity: int = SUMMARY_CAPACITY
) -> DataFrame:
    """Return the entities that may account for at least ``min_share`` of all mentions, given the summary's error bound."""
    total = summary.where(col("entity").isNull()).select(F.sum("weight")).scalar()
    estimates = summary.dropna().select(
        "entity", col("weight").alias("mention_estimate"), total.alias("total_mentions")
    )
    return estimates.where(
        col("mention_estimate")
        >= col("total_mentions") * (min_share - 1 / (capacity + 1))
    )
