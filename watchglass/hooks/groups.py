"""Split sorted Arrow batches into groups by key within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def iter_key_groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key values, non-key columns) for each run of consecutive rows with equal keys. Nulls compare equal."""
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    value_batch = batch.drop_columns(list(keys))
    group_keys = zip(*(batch[key].take(group_starts).to_pylist() for key in keys))
    for group_key, (start, stop) in zip(
        group_keys, pairwise([*group_starts.tolist(), batch.num_rows])
    ):
        yield group_key, value_batch.slice(start, stop - start)
