import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import count

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    reference_component_ids,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from watchglass.llm.simhash import (
    build_covering_masks,
    find_fingerprint_edges,
    simhash_groups,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius=3):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all((mask & UINT64_MASK).bit_count() >= 32 for mask in masks)
    for bits in combinations(range(64), radius):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(not diff_bits & mask for mask in masks)


def test_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É two",
        "é two",
        "a b",
        "A\tb\x0bc\x0cd\re",
        "a b c d e",
        "x y z x y z",
    ]
    for seed in range(6):
        original = words(seed, 300)
        texts += [
            " ".join(original[:pos] + ["changed"] + original[pos + 1 :])
            for pos in range(0, 300, 40)
        ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = reference_component_ids(len(texts), brute_force_near_pairs(fingerprints))
    assert len(set(expected)) < len(set(fingerprints))

    result = collect_by_id(
        simhash_groups(with_conflicting_columns(documents(spark, texts)))
    )
    assert [
        result[doc_id].fingerprint & UINT64_MASK for doc_id in range(len(texts))
    ] == fingerprints
    assert [result[doc_id].component_id for doc_id in range(len(texts))] == expected
    assert expected[:7] == [0, 0, 0, 3, 3, 5, 6]


def test_splitting_oversized_buckets_preserves_connected_components(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(1)
    base_fingerprint = -rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 22)
    fingerprints = sorted(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
            for _ in range(900)
        }
    )
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = [
        (fingerprints.index(a), fingerprints.index(b))
        for a, b in find_fingerprint_edges(fingerprints_df, 3, bucket_rows=8).collect()
    ]
    expected = reference_component_ids(
        len(fingerprints), brute_force_near_pairs(fingerprints)
    )
    assert 100 < len(set(expected)) < len(fingerprints)
    assert reference_component_ids(len(fingerprints), edges) == expected


def test_very_long_texts_are_not_truncated(spark):
    texts = [generate_text(1, 70_000) + " x y z" * 30_000, generate_text(1, 70_000)]
    result = collect_by_id(simhash_groups(documents(spark, texts)))
    assert result[0].fingerprint & UINT64_MASK == reference_simhash(texts[0])
    assert result[1].component_id == 1


def test_handles_duplicate_rows_and_skewed_groups(spark, as_if_large):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "the same words again") for doc_id in range(5, 60)]
        + [(2, "other")] * 2,
    )
    counts = simhash_groups(docs).groupBy("component_id").agg(count("*"))
    assert dict(counts.collect()) == {5: 55, 2: 2}


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
