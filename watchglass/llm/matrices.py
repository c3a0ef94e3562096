"""Helpers for converting and aggregating dense matrices with Arrow and Spark."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_SLICE_SIZE = 32


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all Arrow batches of ``df``, returning zeros for empty input.

    Each partition computes a partial sum, and Spark aggregates those by slice, so the driver collects
    only one array of ``shape`` regardless of the number of partitions.
    """
    size = math.prod(shape)
    n_slices = math.ceil(size / _SLICE_SIZE)
    columns = [f"value_{i}" for i in range(_SLICE_SIZE)]

    def sum_partition(batches):
        total = np.zeros((n_slices, _SLICE_SIZE))
        for batch in batches:
            total.reshape(-1)[:size] += batch_fn(batch).ravel()
        nonzero_slices = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_slices, *np.ascontiguousarray(total[nonzero_slices].T)],
            ["slice", *columns],
        )

    schema = ", ".join(["slice long", *(f"{name} double" for name in columns)])
    slice_ids, *values = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("slice")
        .sum(*columns)
        .toArrow()
        .columns
    )
    total = np.zeros((n_slices, _SLICE_SIZE))
    total[slice_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in values]
    )
    return total.ravel()[:size].reshape(shape)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per list, zero-padded to ``width``."""
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < list_lengths(lists)[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
