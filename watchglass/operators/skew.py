"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from watchglass.scratch import materialize
from watchglass.session import get_shuffle_partitions

# Session config: a key with at most this many rows is never salted, regardless of its share of the data.
HOT_KEY_ROWS_CONF = "spark.watchglass.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5000
# A stream's hot keys are not known in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 32
# Target number of rows per side in each grid join cell.
GRID_CELL_ROWS = 256
# Maximum number of 64-bit blocks in a Bloom filter. Gives a 5% false positive rate at ten million keys.
BLOOM_BLOCKS = 2**20
INPUT_BYTES_PER_PARTITION = 128 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It ignores rows added by ``explode``, so materialize those first."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if the input files of ``df`` are large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    input_bytes = sum(leaf.relation().sizeInBytes() for leaf in relations)
    return max(
        get_shuffle_partitions(df.sparkSession),
        input_bytes // INPUT_BYTES_PER_PARTITION,
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it may be too large to broadcast, so its actual size determines the join strategy."""
    return df if can_broadcast(df) else materialize(df)


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none.

    A key is hot if its row count exceeds both half the average partition size and the configured threshold.
    There are fewer than two such keys per shuffle partition, so they are safe to collect to the driver.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("fingerprint")).count()
    avg_partition_rows = counts.select(
        F.sum("count") / get_shuffle_partitions(spark)
    ).scalar()
    hot_keys = counts.where(
        col("count") > greatest(avg_partition_rows / 2, lit(_get_hot_key_threshold(df)))
    ).collect()
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def compute_salt_count(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each key of ``facts``, or None if no salting is needed."""
    if facts.isStreaming:
        return lit(STREAM_SALT_BUCKETS)
    is_hot_key = detect_hot_keys(facts, keys)
    return (
        None
        if is_hot_key is None
        else when(is_hot_key, _get_split_count(facts)).otherwise(1)
    )


def compute_salt_count_from_size(facts: DataFrame, size_col: str) -> Column:
    """Like :func:`compute_salt_count`, without a scan. Both sides need the key's fact count in ``size_col``."""
    return least(
        ceil(col(size_col) / _get_hot_key_threshold(facts)),
        lit(_get_split_count(facts)),
    ).cast("int")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salts: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join by spreading each key's facts over ``salts`` buckets and replicating its lookup rows to each bucket."""
    if salts is None:
        return facts.join(lookup, list(keys), how)
    salted_facts = facts.withColumn("_salt", _assign_salt(facts, salts))
    replicated_lookup = lookup.withColumn("_salt", _explode_salts(salts))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed facts to a lookup table with few rows per key (inner, left, semi or anti join).

    The lookup table is broadcast if it is small enough; otherwise the hot keys in ``facts`` are salted.
    """
    return file_backed_lookup_join(facts, materialize_if_large(lookup), keys, how)


def file_backed_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, for a lookup table whose size is known because it is read directly from files."""
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, compute_salt_count(facts, keys), how)


def apply_bloom_filter(df: DataFrame, included_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``included_keys``, plus false positives, without a shuffle. Supports streaming."""
    return df.join(*_build_bloom_filter(included_keys, key), "left_semi")


def bloom_anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Anti join wide rows, using a Bloom filter to shuffle only the possible matches."""
    excluded_keys = materialize_if_large(excluded_keys.select(key).distinct())
    if can_broadcast(excluded_keys):
        return df.join(broadcast(excluded_keys), key, "left_anti")
    bloom = _build_bloom_filter(excluded_keys, key)
    return (
        df.join(*bloom, "left_semi")
        .join(excluded_keys, key, "left_anti")
        .unionByName(df.join(*bloom, "left_anti"))
    )


def bloom_deduplicate(df: DataFrame, duplicate_keys: DataFrame, key: str) -> DataFrame:
    """Apply ``distinct`` to wide rows, using a Bloom filter to shuffle only the possible duplicates.

    ``duplicate_keys`` must contain the ``key`` of every row that occurs more than once.
    """
    bloom = _build_bloom_filter(duplicate_keys, key)
    return (
        df.join(*bloom, "left_semi")
        .distinct()
        .unionByName(df.join(*bloom, "left_anti"))
    )


def _build_bloom_filter(members: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Build a blocked Bloom filter with three bits per key, returning its block table and membership condition.

    The table is broadcast because its size is bounded regardless of the number of members.
    """
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(`{key}`) >> {shift} & 63))"
            for shift in (40, 46, 52)
        )
    )
    block_id = xxhash64(key).bitwiseAND(BLOOM_BLOCKS - 1)
    blocks = materialize(
        members.groupBy(block_id.alias("_block")).agg(bit_or(mask).alias("_bits"))
    )
    return broadcast(blocks), (block_id == col("_block")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key.

    ``size_col`` is an upper bound on the key's row count per side and must be equal on both sides. A hot
    key is split into a grid of cells that are distributed across tasks; a small key uses a single cell.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    grid_size = least(
        ceil(col(size_col) / GRID_CELL_ROWS), lit(math.isqrt(_get_split_count(left)))
    ).cast("int")
    join_keys = [*keys, size_col, "_across", "_down"]
    left = left.withColumn("_across", _assign_salt(left, grid_size)).withColumn(
        "_down", _explode_salts(grid_size)
    )
    right = right.withColumn("_down", _assign_salt(right, grid_size)).withColumn(
        "_across", _explode_salts(grid_size)
    )
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_across", "_down")


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _get_split_count(df: DataFrame) -> int:
    # Salt buckets are hash partitioned, so too few of them would be distributed unevenly.
    return max(get_shuffle_partitions(df.sparkSession), 128)


def _assign_salt(df: DataFrame, salt_count: Column) -> Column:
    # Derive the salt from the row's values, so that partitioning is deterministic across task retries.
    hashable_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, MapType)
    ]
    return when(
        salt_count > 1, pmod(xxhash64(*hashable_columns), salt_count).cast("int")
    ).otherwise(0)


def _explode_salts(salt_count: Column) -> Column:
    return explode(sequence(lit(0), salt_count - 1))
