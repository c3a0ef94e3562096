"""Apply a user-defined rule to the sorted rows of each key's closed window.

Spark sorts the rows, spilling to disk if needed, and the rule consumes them one Arrow batch at a time,
so a window never has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchglass.functions.times import MINUTE, floor_to
from watchglass.hooks.groups import iter_key_groups
from watchglass.operators.skew import detect_hot_keys, estimate_shuffle_partitions

GroupFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]
_RESULTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class WindowRule:
    """A rule whose ``function`` maps batches of the SQL expressions in ``reads`` to tuples matching ``columns``.

    The optional ``condense`` function pre-aggregates consecutive rows into fewer rows with the same schema,
    without changing the rule's result. If it is set, a hot key's window is first pre-aggregated in parallel,
    in event-time buckets of ``stretch_ms``.
    """

    function: GroupFunction
    reads: Sequence[str]
    columns: str
    condense: GroupFunction | None = None
    stretch_ms: int = MINUTE


def apply_window_rule(
    df: DataFrame, keys: Sequence[str], rule: WindowRule
) -> DataFrame:
    """Apply a rule to a table or a micro-batch of complete windows.

    Returns the keys, ``window_start_ms`` and the rule's columns. Each key's window is sorted by
    ``timestamp_ms`` and then ``msg_id``; see ``windows.buffer_until_window_close``.
    """
    group_cols = [*keys, "window_start_ms"]
    order = ["_time", "_id"]
    input_df = df.selectExpr(
        *group_cols, "timestamp_ms AS _time", "msg_id AS _id", *rule.reads
    )
    is_hot_key = detect_hot_keys(df, group_cols) if rule.condense else None
    if is_hot_key is not None:
        bucketed_df = input_df.where(is_hot_key).withColumn(
            "_stretch", floor_to(col("_time"), rule.stretch_ms)
        )
        value_schema = input_df.drop(*group_cols, *order).schema.toNullable().toDDL()
        partials_df = apply_per_group(
            bucketed_df,
            [*group_cols, "_stretch"],
            order,
            _with_row_numbers(rule.condense),
            f"_id bigint, {value_schema}",
        )
        input_df = input_df.where(~is_hot_key).unionByName(
            partials_df.withColumnRenamed("_stretch", "_time")
        )
    return apply_per_group(input_df, group_cols, order, rule.function, rule.columns)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: GroupFunction,
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return its results alongside the group's keys.

    ``func`` receives the rows sorted by ``order``, without the ``keys`` and ``order`` columns.
    """
    output_schema = StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(result_schema)]
    )
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (
                key_slice
                for batch in batches
                for key_slice in iter_key_groups(batch, keys)
            ),
            itemgetter(0),
        )
        results = (
            (*key, *result)
            for key, key_slices in groups
            for result in func(map(itemgetter(1), key_slices))
        )
        for chunk in batched(results, _RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    sorted_df = df.repartition(
        estimate_shuffle_partitions(df), *keys
    ).sortWithinPartitions(*keys, *order)
    return sorted_df.drop(*order).mapInArrow(process_partition, output_schema)


def _with_row_numbers(func: GroupFunction) -> GroupFunction:
    return lambda batches: (
        (row_number, *row) for row_number, row in enumerate(func(batches))
    )
