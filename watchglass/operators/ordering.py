"""Skew-safe ordered operations per key that never shuffle all of a hot key's rows to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from watchglass.operators.skew import detect_hot_keys
from watchglass.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _select_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return _select_per_key(df, keys, order, max_by)


def _select_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], select_fn: Callable
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        select_fn(payload, struct(*order)).alias("_picked")
    )
    return selected.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``rank_no``. Spark pushes the limit below the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= limit)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value``, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def row_count() -> RunningAggregate:
    return total(lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedScan:
    """Running aggregates over each key's rows in order, like a window but safe for hot keys.

    Non-skewed keys use a plain window. A hot key is range-partitioned into blocks; each block's window
    result is combined with the aggregates of the preceding blocks. Create with :func:`ordered_scan`.
    """

    data: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def before(self, **aggregates: RunningAggregate) -> OrderedScan:
        """Add aggregates over the key's preceding rows. If there are none, sums are 0 and min/max are null."""
        return self._scan(aggregates, asc)

    def after(self, **aggregates: RunningAggregate) -> OrderedScan:
        """Add aggregates over the key's following rows."""
        return self._scan(aggregates, desc)

    def where(self, condition: Column) -> OrderedScan:
        return replace(self, data=self.data.where(condition))

    def rows(self) -> DataFrame:
        return self.data.drop("_block", "_whole")

    def _scan(
        self, aggregates: dict[str, RunningAggregate], direction: Callable
    ) -> OrderedScan:
        is_split = "_block" in self.data.columns
        df = self._with_carry(aggregates, direction) if is_split else self.data
        window = _preceding_window(
            [*self.keys, "_block"] if is_split else self.keys,
            map(direction, self.order),
        )
        results = {
            name: agg.combine(
                agg.aggregate(agg.value).over(window),
                col("_carry")[name] if is_split else lit(None),
            )
            for name, agg in aggregates.items()
        }
        return replace(self, data=df.withColumns(results).drop("_carry"))

    def _with_carry(
        self, aggregates: dict[str, RunningAggregate], direction: Callable
    ) -> DataFrame:
        block_aggregates = (
            self.data.where(col("_block").isNotNull())
            .groupBy(*self.keys, "_block")
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _preceding_window(self.keys, [direction("_block")])
        join_key = struct(*self.keys, "_block").alias("_place")
        carry = struct(
            *(
                agg.aggregate(col(name)).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # Safe to broadcast at any data size: one row per (hot key, block), at most three per shuffle partition.
        carry_lookup = broadcast(
            block_aggregates.select(join_key, carry.alias("_carry"))
        )
        return (
            self.data.select("*", join_key)
            .join(carry_lookup, "_place", "left")
            .drop("_place")
        )


def ordered_scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedScan:
    """Prepare ``df`` for running aggregates. If ``keys`` is empty, all rows form a single group."""
    if keys:
        is_hot = detect_hot_keys(df, keys)
    else:
        df = df.withColumn("_whole", lit(True))
        keys = ["_whole"]
        is_hot = lit(True)
    if is_hot is None:
        return OrderedScan(df, keys, order)
    # Range boundaries are sampled, so materialize the blocks to keep them stable across evaluations.
    blocks = materialize(
        df.where(is_hot)
        .repartitionByRange(*keys, *order)
        .withColumn("_block", spark_partition_id())
    )
    return OrderedScan(
        blocks.unionByName(df.where(~is_hot), allowMissingColumns=True), keys, order
    )


def _preceding_window(keys, order):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
