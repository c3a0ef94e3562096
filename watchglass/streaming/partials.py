"""Map-side partial aggregation ahead of stateful operators.

A stateful operator processes all rows for a key in one task. An upstream streaming aggregation would need
its own shuffle and state, and would silently drop late rows. Aggregating within each partition avoids all
of that, and reduces a hot key to one row per task and group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PARTIAL_AGG_BYTES = 32 * 2**20


def aggregate_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Partially aggregate rows by ``keys`` within each partition. Supports streaming DataFrames.

    ``folds`` maps each column to its aggregate function: ``sum``, ``min``, ``max`` or ``first`` (sorted
    by ``order``). Other non-key columns are dropped.
    """
    selected = df.select(*keys, *folds)
    return selected.mapInArrow(
        partial(fold_batches, keys=keys, folds=folds, order=order),
        selected.schema.toNullable(),
    )


def fold_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    folds: Mapping[str, str],
    order: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition's Arrow batches for :func:`aggregate_within_partitions`."""
    options = {"first": pc.ScalarAggregateOptions(skip_nulls=False)}
    aggregates = [
        (name, agg_func, options.get(agg_func)) for name, agg_func in folds.items()
    ]
    for table in coalesce_batches(batches):
        sorted_table = (
            table.sort_by([(name, "ascending") for name in order]) if order else table
        )
        aggregated = sorted_table.group_by(list(keys), use_threads=False).aggregate(
            aggregates
        )
        yield from aggregated.rename_columns([*keys, *folds]).to_batches()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = PARTIAL_AGG_BYTES
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
