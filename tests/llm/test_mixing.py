import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan
from watchglass.llm.mixing import (
    cyclic_weights,
    document_sizes,
    plan_mix,
    source_targets,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def mix_sources(sizes, *args, **kwargs):
    return plan_mix(sizes, *args, **kwargs).decisions(sizes)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes = table(
        spark,
        SIZES_SCHEMA,
        [(0, source, 1) for source in (None, "é", "b", "Z", "b", "a")],
    )
    assert dict(cyclic_weights(sizes, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = table(
        spark,
        SIZES_SCHEMA,
        [
            (0, "a", 10),
            (1, "b", 100),
            (2, "c", 590),
            (3, None, 300),
            (4, "unweighted", 0),
        ],
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    targets = {
        row.source: row.target for row in source_targets(sizes, weights).collect()
    }
    assert targets == {"a": 30, "b": 300, "c": 335, None: 335, "unweighted": 0}
    assert [
        row.target
        for row in source_targets(
            sizes.where("source = 'a'"), weights, share=9
        ).collect()
    ] == [30]


def test_stratified_pareto_sampling_selects_lowest_ranks_and_meets_targets(
    spark, either_size
):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aabbbbbc"), int(rng.lognormvariate(5, 1)) + 1)
        for doc_id in range(3000)
    ]
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 5.0), ("b", 2.0), ("c", 2.0)])
    mix = (
        mix_sources(table(spark, SIZES_SCHEMA, rows), weights)
        .withColumn("hash", xxhash64("doc_id", lit(0)))
        .collect()
    )

    sampled_words = Counter()
    strata = defaultdict(list)
    for row in mix:
        sampled_words[row.source, row.target] += row.copies * row["size"]
        uniform = row.hash % 2**64 / 2**64
        rank = (
            uniform / (1 - uniform) * (1 - row.inclusion) / row.inclusion
            if row.inclusion
            else math.inf
        )
        extra_copies = row.copies - math.floor(row.target / row.source_size)
        strata[row.source, (row["size"] ** 2).bit_length()].append(
            (rank, extra_copies, row.inclusion)
        )
    assert all(
        n_words == pytest.approx(target, rel=0.01)
        for (_, target), n_words in sampled_words.items()
    )
    for members in strata.values():
        sample_size = sum(inclusion for _, _, inclusion in members)
        assert sample_size == pytest.approx(round(sample_size))
        assert [extra_copies for _, extra_copies, _ in sorted(members)] == [1] * round(
            sample_size
        ) + [0] * (len(members) - round(sample_size))
    assert len({row.inclusion for row in mix}) > 5 * len(strata)


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(doc_id, "a", 7) for doc_id in range(100)]
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 1.0)])
    baseline, reordered, reseeded = (
        {
            row.doc_id
            for row in mix_sources(
                table(spark, SIZES_SCHEMA, input_rows), weights, 0.3, seed=seed
            ).collect()
            if row.copies
        }
        for input_rows, seed in ((rows, 0), (rows[::-1], 0), (rows, 1))
    )
    assert baseline == reordered != reseeded and len(baseline) == len(reseeded) == 30


def test_rank_ties_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(F, "shiftrightunsigned", lambda *args: lit(2**51))
    sizes = table(spark, SIZES_SCHEMA, [(-doc_id, "a", 7) for doc_id in range(10)])
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 1.0)])
    assert {
        row.doc_id for row in mix_sources(sizes, weights, 0.3).collect() if row.copies
    } == {-9, -8, -7}


def test_decisions_and_mixed_corpus_handle_edge_cases(spark):
    rows = [
        (0, None, None, "a"),
        (1, " \t", None, "b"),
        (2, "x\xa0y z", None, None),
        (2, "x\xa0y z", None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, (3, "w " * 500_000, None, "a")])
    )
    sizes = document_sizes(docs)
    mix = plan_mix(sizes, cyclic_weights(sizes, (5, 2, 1)))
    actual = sorted(
        (row.doc_id, row["size"], row.target, row.copies)
        for row in mix.decisions(sizes).collect()
    )
    assert actual == [
        (0, 0, 499_992, 0),
        (1, 0, 0, 0),
        (2, 2, 12, 3),
        (2, 2, 12, 3),
        (3, 500_000, 499_992, 1),
    ]
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns and ") Exchange" not in physical_plan(
        mixed_df
    )
    assert Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == {
        2: 6,
        3: 1,
    }


def test_empty_table(spark):
    sizes = document_sizes(documents(spark, []))
    assert mix_sources(sizes, cyclic_weights(sizes, (1,))).collect() == []
