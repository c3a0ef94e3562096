"""Stream deduplication. Duplicates are reduced map-side before any shuffle, regardless of their number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    min_by,
    struct,
)

from watchglass.schemas import INGEST_ORDER


def deduplicate_messages(
    messages: DataFrame, retention: str | None = None
) -> DataFrame:
    """Deduplicate messages by ``msg_id``.

    IDs stay in state indefinitely or, with ``retention`` (such as "7 days"), for at least that long after
    this job first read them. A duplicate arriving after that may be emitted; a new message is never dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["msg_id"], return_index=True)[1])

    locally_deduped = messages.mapInArrow(deduplicate_batches, messages.schema)
    if retention is None:
        return locally_deduped.dropDuplicates(["msg_id"])
    # Watermark on the batch's processing time so that no message can be dropped as late.
    watermarked = locally_deduped.withColumn(
        "batch_time", current_timestamp()
    ).withWatermark("batch_time", retention)
    return watermarked.dropDuplicatesWithinWatermark(["msg_id"]).drop("batch_time")


class FirstArrivalDeduplicator:
    """Keep the first row per ``key`` in ingest order, with no state expiry. Rows with a null key are all kept.

    ``dropDuplicates`` would keep an arbitrary row within a batch, so the state holds each key's first
    ``msg_id`` instead. Run ``stream`` in update mode and filter each micro-batch with :meth:`passed`.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        # Order by batch time first, so an out-of-order file cannot replace a row that was already emitted.
        keyed = rows.where(col(key).isNotNull()).withColumn(
            "batch_time", current_timestamp()
        )
        first_ids = keyed.groupBy(key).agg(
            min_by("msg_id", struct("batch_time", *INGEST_ORDER)).alias("winner")
        )
        self.stream = rows.unionByName(
            first_ids.select("winner"), allowMissingColumns=True
        )
        self._key = key

    def passed(self, batch_df: DataFrame) -> DataFrame:
        is_first = (
            count("winner").over(Window.partitionBy(coalesce("winner", "msg_id"))) > 0
        )
        flagged = batch_df.withColumn("has_won", is_first).where(col("winner").isNull())
        return flagged.where(col("has_won") | col(self._key).isNull()).drop(
            "winner", "has_won"
        )
