"""Compute corpus-wide totals for each document block's keys without loading the full table into any task.

A shard is a key range. Each block sends a shard one message with its keys and counts in that range. The
shard aggregates them and responds in the same order, so responses can omit the keys. Keys are
delta-encoded, and all integers are stored as varints (seven bits per byte).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from watchglass.llm.texts import byte_view
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize

SHARD_MESSAGE_SCHEMA = "block long, shard long, data binary"
_VARINT_LIMITS = 128 ** np.arange(1, 9)


def build_shard_messages(
    block_id: int, keys: np.ndarray, counts: Sequence[np.ndarray], keys_per_shard: int
) -> pa.RecordBatch:
    """Encode a block's ascending, non-negative ``keys`` and their ``counts`` as one message per shard."""
    shard_ids = keys // keys_per_shard
    deltas = np.diff(keys, prepend=0)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    deltas[starts] = keys[starts] % keys_per_shard
    data = _encode_varints(
        np.column_stack([deltas, *counts]), np.append(starts, len(keys))
    )
    return pa.record_batch(
        [np.full(len(starts), block_id), shard_ids[starts], data],
        ["block", "shard", "data"],
    )


class Shard:
    """Aggregates the messages from :func:`build_shard_messages` for one key range.

    ``totals`` has one row per distinct key, in ascending order, and ``n_counts`` columns.
    """

    def __init__(self, received: pa.Table, n_counts: int) -> None:
        entries, self._bounds = _decode_varints(
            received["data"].combine_chunks(), 1 + n_counts
        )
        prefix_sums = np.cumsum(np.append(0, entries[:, 0]))
        keys = prefix_sums[1:] - np.repeat(
            prefix_sums[self._bounds[:-1]], np.diff(self._bounds)
        )
        self._senders = received.select(["block", "shard"])
        self._keys, self._key_at = np.unique(keys, return_inverse=True)
        self.totals = np.column_stack(
            [np.bincount(self._key_at, counts) for counts in entries.T[1:]]
        ).astype(np.int64)

    def reply(self, values: np.ndarray) -> pa.Table:
        """Build each block's response for the keys it sent. ``values`` has one row per distinct key."""
        return self._senders.append_column(
            "data", _encode_varints(values[self._key_at], self._bounds)
        )

    def pooled(self, sender_id: int) -> pa.Table:
        """Encode the totals as a single message, using ``sender_id`` as its block ID."""
        data = _encode_varints(
            np.column_stack([np.diff(self._keys, prepend=0), self.totals]),
            np.array([0, len(self._keys)]),
        )
        return pa.table(
            {"block": [sender_id], "shard": self._senders["shard"][:1], "data": data}
        )


def exchange(
    sent: DataFrame,
    n_counts: int,
    answer: Callable[[pa.Table], pa.Table],
    schema: str,
    n_blocks: int,
    group_rows: int,
) -> DataFrame:
    """Apply ``answer`` to each shard's messages and return the responses. Any columns it adds must be additive.

    A shard with a hot key receives a message from every block. Shards with more than ``group_rows`` messages use
    two-stage aggregation: messages are salted into pools and pre-aggregated, the shard responds to each pool,
    and each pool fans the response out to its blocks.
    """
    if n_blocks <= group_rows:
        return sent.groupBy("shard").applyInArrow(answer, schema)

    def pre_aggregate(group_key: tuple, received: pa.Table) -> pa.Table:
        return Shard(received, n_counts).pooled(group_key[1].as_py())

    def fan_out_response(received: pa.Table, response: pa.Table) -> pa.Table:
        shard = Shard(received, n_counts)
        responses = shard.reply(
            _decode_varints(response["data"].combine_chunks(), 1)[0].reshape(
                len(shard.totals), -1
            )
        )
        for name in response.drop_columns(responses.column_names).column_names:
            responses = responses.append_column(
                name,
                pa.array(np.pad(response[name].to_numpy(), (0, len(responses) - 1))),
            )
        return responses

    sent = materialize(sent)
    hot_shards = (
        sent.groupBy("shard")
        .agg(ceil(count("*") / group_rows).alias("pools"))
        .where("pools > 1")
    )
    # Pool IDs are negative so they cannot collide with block IDs.
    salted = lookup_join(sent, hot_shards, ["shard"], "left").withColumn(
        "pool", -1 - pmod(xxhash64("block"), "pools")
    )
    groups = salted.where("pool IS NOT NULL").groupBy("shard", "pool")
    messages = (
        salted.where("pool IS NULL")
        .select(sent.columns)
        .union(groups.applyInArrow(pre_aggregate, SHARD_MESSAGE_SCHEMA))
    )
    responses = materialize(messages.groupBy("shard").applyInArrow(answer, schema))
    forwarded = groups.cogroup(
        responses.where("block < 0").groupBy("shard", "block")
    ).applyInArrow(fan_out_response, schema)
    return responses.where("block >= 0").union(forwarded)


def join_shard_responses(
    blocks: DataFrame, responses: DataFrame, output_col: str
) -> DataFrame:
    """Join each block with its shard responses as ``output_col``. Decode the column with :func:`answers`."""
    sorted_payloads = sort_array(collect_list(struct("shard", "data")))["data"]
    # Spark cannot estimate the size of packed rows, so force a sort-merge join to prevent a broadcast.
    return blocks.join(
        responses.groupBy("block").agg(sorted_payloads.alias(output_col)).hint("merge"),
        "block",
        "left",
    )


def answers(responses: pa.ListScalar, n_columns: int) -> np.ndarray:
    """Decode a block's responses into one row of ``n_columns`` integers per key it sent, in key order."""
    return (
        _decode_varints(responses.values, n_columns)[0]
        if responses.is_valid
        else np.zeros((0, n_columns), np.int64)
    )


def _encode_varints(entries: np.ndarray, row_offsets: np.ndarray) -> pa.BinaryArray:
    values = entries.ravel()
    byte_offsets = np.cumsum(
        np.append(0, np.searchsorted(_VARINT_LIMITS, values, "right") + 1)
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[row_offsets * entries.shape[1]].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def _decode_varints(encoded: pa.Array, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = byte_view(encoded)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    pending = np.arange(len(ends))
    for offset in range(1, sizes.max(initial=0)):
        pending = pending[sizes[pending] > offset]
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 127
    return (
        values.reshape(-1, n_columns),
        np.searchsorted(ends, byte_offsets) // n_columns,
    )
