"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each hash table buckets fingerprints by the bits selected by one mask. The masks guarantee that any two
fingerprints within the Hamming radius share at least one bucket, so there are no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    lit,
    size,
)

from watchglass.llm.groups import with_component_ids
from watchglass.llm.matrices import list_lengths
from watchglass.llm.texts import places
from watchglass.operators.graph import min_reachable_nodes
from watchglass.operators.skew import estimate_size_bytes, file_backed_lookup_join
from watchglass.scratch import materialize, materialize_with
from watchglass.session import get_shuffle_partitions

SEED = 42
# LSH uses 2^(radius + 1) - 1 tables, so a larger radius needs a different algorithm.
MAX_RADIUS = 6
_SHINGLE_BATCH_SIZE = 2**16
_BUCKET_BATCH_SIZE = 256
_ENTRY_BYTES_PER_TASK = 32 * 2**20


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 128
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest
    doc_id in the connected component. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Texts are never truncated. Duplicate rows each get the same result. A null doc_id
    never identifies a component. Other columns are ignored, and empty input returns no rows.
    ``bucket_rows`` limits the comparison work per bucket and does not affect the result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    edges = find_fingerprint_edges(fingerprints, radius, bucket_rows)
    return with_component_ids(
        fingerprints.withColumn("node", col("fingerprint")), "doc_id", edges
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a long: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending ``base_mask``, so that any ``radius`` free bits are all excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. The mask for a vector ``v``
    selects the bits whose vector has an odd dot product with ``v``. The vectors of ``radius`` bits cannot
    span the space, so some ``v`` is orthogonal to all of them.
    """
    # Unit vectors come first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda vector: (vector.bit_count() > 1, -vector.bit_count()),
    )
    free_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not base_mask & bit
    ]
    return [
        base_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 128
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``radius``.

    Buckets with more than ``bucket_rows`` fingerprints are split with new covering masks over their free
    bits. Each level roughly halves the free bits, and a bucket with ``f`` free bits holds at
    most ``2^f`` fingerprints, so a few levels suffice for any input.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_rows < 2**radius:
        raise ValueError(
            f"the radius must lie between 0 and {MAX_RADIUS}, and buckets must hold 2^radius rows"
        )
    pending = materialize(fingerprints.select("fingerprint").distinct()).withColumn(
        "mask", lit(0).cast("long")
    )
    masks, edge_dfs = [0], []
    while masks:
        entries = _refine_buckets(pending, masks, radius)
        oversized_counts = (
            entries.groupBy("mask", "bits").count().where(col("count") > bucket_rows)
        )
        oversized_buckets, masks = materialize_with(
            oversized_counts.drop("count"), collect_set("mask")
        )
        if masks:
            pending = materialize(
                file_backed_lookup_join(
                    entries, oversized_buckets, ["mask", "bits"], "semi"
                ).drop("bits")
            )
            entries = file_backed_lookup_join(
                entries, oversized_buckets, ["mask", "bits"], "anti"
            )
        buckets = entries.groupBy("mask", "bits").agg(
            collect_list("fingerprint").alias("members")
        )
        candidate_buckets = buckets.where(size("members") > 1).select("members")
        edge_dfs.append(
            candidate_buckets.mapInArrow(
                partial(_find_bucket_edges, radius=radius), "a long, b long"
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _refine_buckets(pending: DataFrame, masks: list[int], radius: int) -> DataFrame:
    # The number of masks depends only on the radius and the level, not on the data.
    refined_masks = {
        mask: list(set(build_covering_masks(radius, mask))) for mask in masks
    }
    mask_lookup = from_json(lit(json.dumps(refined_masks)), "map<string, array<long>>")
    # Size partitions for the exploded entries; Spark would size them by the much smaller fingerprint input.
    expanded_bytes = estimate_size_bytes(pending) * max(
        map(len, refined_masks.values())
    )
    n_partitions = max(
        get_shuffle_partitions(pending.sparkSession),
        expanded_bytes // _ENTRY_BYTES_PER_TASK,
    )
    repartitioned = pending.repartition(n_partitions, "fingerprint")
    entries = repartitioned.withColumn(
        "mask", explode(mask_lookup[col("mask").cast("string")])
    )
    if len(masks) > 1:
        entries = entries.distinct()
    return entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare within buckets and emit an edge from each matched fingerprint to its component root, not every pair."""
    for batch in batches:
        for start in range(0, len(batch), _BUCKET_BATCH_SIZE):
            buckets = batch["members"].slice(start, _BUCKET_BATCH_SIZE)
            values = buckets.flatten().to_numpy()
            positions = places(list_lengths(buckets))
            nodes, node_ids = np.unique(values, return_inverse=True)
            roots = np.arange(len(nodes))
            candidates = np.arange(len(values))
            for lag in range(1, positions.max() + 1):
                candidates = candidates[positions[candidates] >= lag]
                matches = candidates[
                    np.bitwise_count(
                        (values[candidates] ^ values[candidates - lag]).view(np.uint64)
                    )
                    <= radius
                ]
                roots = min_reachable_nodes(
                    roots[node_ids[matches]], roots[node_ids[matches - lag]], len(nodes)
                )[roots]
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
            )
