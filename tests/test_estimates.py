"""Tests that compare fuzzy name matching, approximate quantiles and heavy hitters with exact results."""

import math
import random
from collections import Counter

from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    make_input_df,
    physical_plan,
    collect_tuples,
)
from watchglass.operators import heavy_hitters, screening, similarity
from watchglass.operators.payments import QUANTILES, compute_amount_quantiles
from watchglass.operators.similarity import LONG_NAME_LENGTH, fuzzy_join_names
from watchglass.plans.traffic import heavy_hitter_entities


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_matches_are_exactly_the_pairs_within_two_edits(spark, either_size):
    rng, alphabet = random.Random(7), "abcdé🙂"
    sanctioned_names = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 4, 10, 11, 12, 25, 63, 64, 65, 66, 130)
    ]

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(min(len(name), rng.choice([12, 999])) + 1)
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + name[pos + rng.randrange(2) :]
            )
        return name

    receiver_counts = Counter(
        apply_random_edits(name) for name in sanctioned_names for _ in range(30)
    )
    payments = [
        {"receiver_name": f" {name.upper()}\t"} for name in receiver_counts.elements()
    ] + [{"receiver_name": None}]
    updates = [
        {"entity_name": name, "entity_type": "SANCTIONED_ENTITY"}
        for name in [*sanctioned_names, *sanctioned_names, " ", None]
    ]
    pairs = (
        (a, b, edit_distance(a, b), count)
        for a, count in receiver_counts.items()
        if a
        for b in sanctioned_names
    )
    matches_df = screening.find_fuzzy_matches(
        make_input_df(spark, "payments", payments),
        make_input_df(spark, "entity_updates", updates),
    )
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_fuzzy_join_matches_two_edit_variants_near_long_name_threshold(spark):
    def single_edit_variants(name: str) -> set[str]:
        positions = range(len(name) + 1)
        return {
            name[:pos] + inserted + name[pos + num_deleted :]
            for pos in positions
            for inserted in ("", "#")
            for num_deleted in (0, 1)
        }

    rng = random.Random(3)
    target_names = [
        "".join(rng.choices("abcdefghé", k=LONG_NAME_LENGTH + extra))
        for extra in (0, 1, 2)
    ]
    pairs = {
        (two_edits, name)
        for name in target_names
        for one_edit in single_edit_variants(name)
        for two_edits in single_edit_variants(one_edit)
    }
    probes_df = spark.createDataFrame([(probe,) for probe, _ in pairs], "probe string")
    targets_df = spark.createDataFrame(
        [(name,) for name in target_names], "target string"
    )
    assert_same_rows(
        fuzzy_join_names(probes_df, "probe", targets_df, "target").drop("distance"),
        list(pairs),
    )


def test_fuzzy_join_matches_two_edit_variants_for_any_segment_count(spark):
    def single_edit_variants(name: str) -> set[str]:
        positions = range(len(name) + 1)
        return {
            name[:pos] + inserted + name[pos + num_deleted :]
            for pos in positions
            for inserted in ("", "#")
            for num_deleted in (0, 1)
        }

    rng = random.Random(4)
    target_names = [
        "".join(rng.choices("abcdefghé", k=length))
        for length in (13, 18, 21, 24, 27, 32, 33, 34)
    ]
    pairs = {
        (two_edits, name)
        for name in target_names
        for one_edit in single_edit_variants(name)
        for two_edits in single_edit_variants(one_edit)
    }
    probes_df = spark.createDataFrame([(probe,) for probe, _ in pairs], "probe string")
    targets_df = spark.createDataFrame(
        [(name,) for name in target_names], "target string"
    )
    assert_same_rows(
        fuzzy_join_names(probes_df, "probe", targets_df, "target").drop("distance"),
        list(pairs),
    )


def test_shuffled_signatures_per_probe_are_bounded(spark, as_if_large, monkeypatch):
    signature_counts = Counter()
    original_join = similarity.salted_join

    def counting_join(signatures_df, *args):
        signature_counts.update(collect_tuples(signatures_df.select("probe")))
        return original_join(signatures_df, *args)

    monkeypatch.setattr(similarity, "salted_join", counting_join)
    names = [
        "".join(random.Random(length).choices("abcdefgh", k=length))
        for length in (12, 22, 32, 90)
    ]
    probes_df = spark.createDataFrame([(name,) for name in names], "probe string")
    assert_same_rows(
        fuzzy_join_names(probes_df, "probe", probes_df.toDF("target"), "target"),
        [(name, name, 0) for name in names],
    )
    assert len(signature_counts) == len(names) and max(signature_counts.values()) <= 45


def test_fuzzy_join_salts_names_with_common_prefix(spark, as_if_large, configure):
    names = [f"national bank of {letter * 4}" for letter in "abcdefghijklmnopqrst"]
    probes_df = spark.createDataFrame([(name,) for name in names], "probe string")
    targets_df = spark.createDataFrame([("national bank of ccxx",)], "target string")
    configure({"spark.sql.shuffle.partitions": 48})
    matches_df = fuzzy_join_names(probes_df, "probe", targets_df, "target")
    assert "_salt" in physical_plan(matches_df)
    assert_same_rows(
        matches_df, [("national bank of cccc", "national bank of ccxx", 2)]
    )


def test_amount_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(8)
    amounts = {
        "GBP": [rng.lognormvariate(3, 2) for _ in range(30_000)],
        "EUR": [-5.0, 0.0, 0.0, 9.0],
        "": [1.0],
    }
    rows = [
        {"currency": currency.lower() or None, "amount": value}
        for currency in amounts
        for value in [*amounts[currency], None]
    ]
    quantile_rows = compute_amount_quantiles(
        make_input_df(spark, "payments", rows)
    ).collect()
    assert {row.currency: row.payment_count for row in quantile_rows} == {
        currency: len(amounts[currency]) for currency in amounts
    }
    for row in quantile_rows:
        sorted_amounts = sorted(amounts[row.currency])
        count = row.payment_count
        for name, q in QUANTILES.items():
            assert (
                row[name]
                in sorted_amounts[
                    max(math.floor((q - 0.002) * count) - 1, 0) : math.ceil(
                        (q + 0.002) * count
                    )
                ]
            )


def test_heavy_hitter_summary_respects_capacity_and_error_bound(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng, capacity, exact_counts, summary_df = random.Random(9), 20, Counter(), None
    for hot_key in ("a", "b", ""):
        names = [
            rng.choice([hot_key, None, str(rng.random()), str(rng.random())])
            for _ in range(1500)
        ]
        exact_counts.update(name for name in names if name is not None)
        summary_df = heavy_hitters.update_summary(
            make_input_df(spark, "mentions", [{"entity": name} for name in names]),
            summary_df,
            capacity,
        )
    weights = dict(collect_tuples(summary_df))
    assert weights.pop(None) == exact_counts.total() and len(weights) <= capacity
    assert all(
        0 <= count - weights.get(name, 0) <= exact_counts.total() / (capacity + 1)
        for name, count in exact_counts.items()
    )
    assert {
        row.entity
        for row in heavy_hitters.find_heavy_hitters(summary_df, 0.1, capacity).collect()
    } == {"a", "b", ""}


def test_heavy_hitter_entities_match_exact_counts_within_tolerance(spark):
    dataset_dir = data_dir("sf0.1")
    exact_counts = Counter(
        dict(
            connect_duckdb(dataset_dir)
            .sql("SELECT entity, count(entity) FROM mentions GROUP BY 1")
            .fetchall()
        )
    )
    total = exact_counts.total()
    actual_rows = heavy_hitter_entities(spark, dataset_dir).collect()
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row.entity for row in actual_rows
    }
    for row in actual_rows:
        assert row.total_mentions == total and exact_counts[row.entity] >= 0.003 * total
        assert abs(row.mention_estimate - exact_counts[row.entity]) <= 0.001 * total
