"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    get,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so it is computed once, rather than inlined into downstream filters by the optimizer."""
    return explode(array(value))


def present(*values: Column) -> Column:
    """Return an array of the non-null values, in order."""
    return array_compact(array(*values))


def array_or_fallback(values: Column, fallback: Column) -> Column:
    """Return ``values`` if non-empty, otherwise an array containing only ``fallback``."""
    return evaluate_once(
        values, lambda arr: when(size(arr) > 0, arr).otherwise(array(fallback))
    )


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from ``struct<key, value>`` entries, keeping the last value for duplicate keys."""
    sorted_entries = sort_array(
        transform(
            entries, lambda e, i: struct(e.key.alias("key"), -i, e.value.alias("value"))
        )
    )
    deduplicated = evaluate_once(
        sorted_entries,
        lambda arr: F.filter(arr, lambda e, i: ~e.key.eqNullSafe(get(arr, i - 1).key)),
    )
    return map_from_entries(transform(deduplicated, lambda e: struct(e.key, e.value)))
