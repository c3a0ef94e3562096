"""Tests for relations and graph algorithms, checked against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    T0,
    assert_same_rows,
    make_input_df,
    physical_plan,
    collect_tuples,
)
from watchglass import files, scratch
from watchglass.functions.times import DAY
from watchglass.operators import communities, graph, network, relations

SANCTIONED_ENTITIES = {"e3", "chain0"}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return skewed mentions: a two-day document with a third of all rows, many small documents, a chain and edge cases."""
    rng = random.Random(5)

    def make_mention(entity: str | None, source_id: str | None, day: int = 0) -> dict:
        return {
            "entity": entity,
            "source_id": source_id,
            "timestamp_ms": T0 + day * DAY + rng.randrange(3),
        }

    records = [
        make_mention(f"e{rng.randrange(150)}", "large", rng.randrange(2))
        for _ in range(160)
    ]
    records += [
        make_mention(f"e{rng.randrange(220)}", f"s{rng.randrange(110)}")
        for _ in range(300)
    ]
    records += [
        make_mention(f"chain{edge + endpoint}", f"link{edge}")
        for edge in range(7)
        for endpoint in (0, 1)
    ]
    records += [
        make_mention("alone", ""),
        make_mention("apart", ""),
        make_mention("E3", None),
        make_mention(None, "large"),
    ]
    return [
        {**row, "msg_id": msg_id, "char_pos": rng.randrange(2)}
        for msg_id, row in enumerate(records)
    ]


@pytest.fixture(scope="module")
def mentions(spark, rows):
    return make_input_df(spark, "mentions", rows).cache()


@pytest.fixture(scope="module")
def listed(spark):
    return (
        spark.createDataFrame(
            [(name,) for name in SANCTIONED_ENTITIES], "name_lc string"
        )
        .coalesce(1)
        .cache()
    )


@pytest.fixture(scope="module")
def documents(rows) -> list[list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["timestamp_ms"], row["char_pos"], row["msg_id"])
    ):
        if row["entity"] and row["source_id"]:
            grouped[row["source_id"], row["timestamp_ms"] // DAY].append(row)
    return list(grouped.values())


@pytest.fixture(scope="module")
def links(rows, documents) -> dict[str, Counter]:
    weights = {row["entity"]: Counter() for row in rows if row["entity"]}
    for document in documents:
        for a, b in itertools.permutations({row["entity"] for row in document}, 2):
            weights[a][b] += 1
    return weights


def distances_from(start: str, adjacency: dict[str, Counter]) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_mention_pairs_and_counts_across_tiles(mentions, documents, as_if_large):
    pairs = [
        pair for document in documents for pair in itertools.combinations(document, 2)
    ]
    pairs_df = relations.build_mention_pairs(mentions, tile_rows=3).select(
        "source_msg_id", "target_msg_id"
    )
    assert_same_rows(pairs_df, [(a["msg_id"], b["msg_id"]) for a, b in pairs])
    counts = Counter((a["entity"], b["entity"]) for a, b in pairs)
    weighted_df = relations.build_weighted_relations(mentions, tile_rows=3).select(
        *relations.PAIR_KEY, "occurrence_count"
    )
    assert_same_rows(weighted_df, [(*pair, count) for pair, count in counts.items()])


def test_degrees_with_large_documents(mentions, links, either_size):
    assert_same_rows(
        network.compute_degrees(mentions),
        [(node, len(neighbours)) for node, neighbours in links.items() if neighbours],
    )


def test_connected_components(mentions, listed, links):
    components = {node: distances_from(node, links) for node in links}
    expected = [
        (
            node,
            min(members),
            len(members),
            sum(m.lower() in SANCTIONED_ENTITIES for m in members),
        )
        for node, members in components.items()
    ]
    assert_same_rows(network.find_entity_components(mentions, listed), expected)


def test_connected_components_of_long_chains_with_small_arrow_batches(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    edges_df = spark.createDataFrame(
        [(f"{c}{n:03}", f"{c}{n + 1:03}") for c in "ab" for n in range(60)],
        "a string, b string",
    )
    roots = collect_tuples(graph.find_components_from_edges(edges_df))
    assert len(roots) == 122
    assert len({root for _, root in roots}) == 2 and all(
        node[0] == root[0] for node, root in roots
    )


def test_sanction_distances(mentions, listed, links, either_size):
    hops_by_source = {
        node: distances_from(node, links)
        for node in links
        if node.lower() in SANCTIONED_ENTITIES
    }
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], source)
                    for source, hops in hops_by_source.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in links
    ]
    assert_same_rows(network.compute_sanction_distances(mentions, listed), expected)


def test_propagated_risk_matches_exact_linear_solution(
    mentions, listed, links, either_size
):
    nodes = sorted(links)
    base_risk = np.array(
        [1.0 if node.lower() in SANCTIONED_ENTITIES else 0.1 for node in nodes]
    )
    weights = np.array([[(links[a] or Counter([a]))[b] for b in nodes] for a in nodes])
    expected = np.linalg.solve(
        np.eye(len(nodes)) - weights / weights.sum(axis=1, keepdims=True) / 2,
        base_risk / 2,
    )
    actual = sorted(collect_tuples(network.propagate_risk(mentions, listed)))
    assert [row[:2] for row in actual] == list(zip(nodes, base_risk))
    assert [row[2] for row in actual] == pytest.approx(expected, rel=5e-4)


def test_trace_funds_follows_only_time_ordered_paths(spark):
    transfers = [
        ("o", "a", 5, 1.0),
        ("a", "b", 5, 1.0),
        ("a", "c", 9, 1.0),
        ("o", "d", 1, 1.0),
        ("d", "e", 2, 1.0),
    ]
    transfers += [
        ("e", "c", 3, 1.0),
        ("c", "f", 4, 1.0),
        ("f", "o", 6, 1.0),
        ("f", "g", 7, 0.0),
        ("f", None, 7, 1.0),
    ]
    payments = [
        {
            "sender_id": sender,
            "receiver_id": receiver,
            "timestamp_ms": ms,
            "amount": amount,
            "transaction_type": "TRANSFER",
        }
        for sender, receiver, ms, amount in transfers
    ]
    updates = [
        {"entity_id": party, "entity_type": "SANCTIONED_ENTITY"}
        for party in ("o", "o", None)
    ]
    assert_same_rows(
        network.trace_funds(
            make_input_df(spark, "payments", payments),
            make_input_df(spark, "entity_updates", updates),
        ),
        [
            ("a", 5, True),
            ("c", 3, False),
            ("d", 1, True),
            ("e", 2, False),
            ("f", 4, False),
        ],
    )


def test_community_detection_recovers_rings_connected_by_a_hub(spark):
    rng = random.Random(6)
    rings = [[f"ring{ring}-{member}" for member in range(9)] for ring in range(6)]
    documents = [rng.sample(ring, 3) for ring in rings for _ in range(30)]
    documents += [["bank", member] for ring in rings for member in ring[:2]]
    documents += [[f"path{step}", f"path{step + 1}"] for step in range(8)] + [["loner"]]
    records = [
        {"entity": e, "source_id": str(n), "timestamp_ms": T0}
        for n, entities in enumerate(documents)
        for e in entities
    ]
    by_entity = {
        row.entity: row
        for row in communities.detect_communities(
            make_input_df(spark, "mentions", records)
        ).collect()
    }
    assert [
        len({by_entity[member].community for member in ring}) for ring in rings
    ] == [1] * 6
    assert len({by_entity[ring[0]].community for ring in rings}) == 6
    assert min(by_entity[ring[0]].cohesion for ring in rings) > 0.85
    assert (by_entity["ring0-0"].component, by_entity["ring0-0"].component_size) == (
        "bank",
        55,
    )
    assert by_entity["path3"] == ("path3", "path0", 9, "path0", 9, 1.0)
    assert by_entity["loner"] == ("loner", "loner", 1, "loner", 1, None)


def make_co_mentions(spark, documents: list[list[str]]):
    records = [
        {"entity": e, "source_id": str(n), "timestamp_ms": T0}
        for n, entities in enumerate(documents)
        for e in entities
    ]
    return make_input_df(spark, "mentions", records)


def build_unit_memberships(mentions_df):
    memberships_df = communities.build_initial_memberships(mentions_df)
    return scratch.materialize(
        memberships_df.withColumn("volume", expr("count(*) OVER (PARTITION BY node)"))
    )


def test_edge_weights_in_a_document_are_equal_and_sum_to_one_per_entity(spark):
    sizes = (2, 7, 40, 200)
    mentions_df = make_co_mentions(
        spark, [[f"{size}-{member}" for member in range(size)] for size in sizes]
    )
    edges = collect_tuples(
        communities.heavy_links(build_unit_memberships(mentions_df), share=1 / 199)
    )
    edge_counts = Counter(
        (int(node.split("-")[0]), round(weight, 6)) for node, _, weight in edges
    )
    assert edge_counts == {
        (size, round(1 / (size - 1), 6)): size * (size - 1) // 2 for size in sizes
    }


def test_heavy_links_are_complete_and_correctly_weighted_across_document_sizes(
    spark, either_size
):
    rng = random.Random(7)
    names = [f"e{i}" for i in range(300)]
    documents = [
        rng.sample(names, size)
        for size in [250, 200, 40, 30, *rng.choices(range(2, 25), k=40)]
    ]
    volumes = Counter(itertools.chain(*documents))
    weights = Counter()
    for entities in documents:
        weights.update(
            dict.fromkeys(
                map(frozenset, itertools.combinations(entities, 2)),
                1 / (len(entities) - 1),
            )
        )
    edges = collect_tuples(
        communities.heavy_links(
            build_unit_memberships(make_co_mentions(spark, documents)), share=0.05
        )
    )
    actual = {frozenset(endpoints): weight for *endpoints, weight in edges}
    assert len(actual) == len(edges) < len(weights) / 5
    assert actual == pytest.approx({pair: weights[pair] for pair in actual}, abs=1e-6)
    assert {
        pair
        for pair, weight in weights.items()
        if weight >= 0.05 * min(map(volumes.get, pair))
    } <= actual.keys()


def test_community_size_is_capped_at_reviewable_size(spark):
    documents = [["hub", f"spoke{i}"] for i in range(12)] + [
        [f"crowd{i}" for i in range(14)]
    ]
    assignments = communities.detect_communities(
        make_co_mentions(spark, documents),
        communities.CommunityConfig(reviewable_size=8),
    ).collect()
    sizes = Counter(row.community for row in assignments)
    assert len(assignments) == 27 and all(
        row.community_size == sizes[row.community] <= 8 for row in assignments
    )
    assert sizes["hub"] == 8 and sum(name.startswith("crowd") for name in sizes) <= 3


def test_hub_without_merge_target_absorbs_its_spokes(spark, monkeypatch):
    call_counter = itertools.count(1)
    original_heavy_links = communities.heavy_links

    def heavy_links_with_call_limit(*args):
        assert next(call_counter) <= 3, "the search does not settle"
        return original_heavy_links(*args)

    monkeypatch.setattr(communities, "heavy_links", heavy_links_with_call_limit)
    spoke_counts = {f"hub{i}": 4 + i % 3 for i in range(9)}
    documents = [
        [hub, f"{hub}-{spoke}"]
        for hub, count in spoke_counts.items()
        for spoke in range(count)
    ]
    documents += [list(pair) for pair in itertools.pairwise(spoke_counts)]
    config = communities.CommunityConfig(reviewable_size=5, min_affinity=0.9)
    communities_df = communities.detect_communities(
        make_co_mentions(spark, documents), config
    ).select("entity", "community", "community_size")
    expected = [(hub, hub, 5) for hub in spoke_counts] + [
        (f"{hub}-{spoke}", hub, 5) for hub in spoke_counts for spoke in range(4)
    ]
    singletons = [
        f"{hub}-{spoke}"
        for hub, count in spoke_counts.items()
        for spoke in range(4, count)
    ]
    assert_same_rows(
        communities_df, expected + [(name, name, 1) for name in singletons]
    )


def test_label_propagation_does_not_broadcast_large_label_sets(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(rows, aggregate):
        plans.append(physical_plan(rows))
        return scratch.materialize_with(rows, aggregate)

    monkeypatch.setattr(graph, "materialize_with", record_plan_and_materialize)
    edges_df = spark.range(40_000).selectExpr("id AS node", "id + 20000 AS neighbour")
    labels_df = graph.propagate_min_labels(
        edges_df,
        spark.range(20_000).selectExpr("id AS node", "0 AS label"),
        col("label") + 1,
    )
    assert_same_rows(labels_df, [(node, node // 20_000) for node in range(60_000)])
    assert len(plans) >= 4 and not any("BroadcastExchange" in plan for plan in plans)


def test_label_propagation_converges_on_long_chain_with_bounded_scratch_dirs(
    spark, as_if_large, monkeypatch, tmp_path
):
    # Use an isolated scratch directory, since other sessions may be writing to the configured one.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))

    def count_scratch_dirs() -> int:
        return len(files.list_child_names(spark, scratch.shared_folder(spark)))

    initial_count = count_scratch_dirs()
    chain_length = 2 * graph.STEPS_PER_MERGE + 2
    edges_df = spark.range(chain_length, numPartitions=1).selectExpr(
        "id AS node", "id + 1 AS neighbour"
    )
    labels_df = graph.propagate_min_labels(
        edges_df,
        spark.range(1).selectExpr("id AS node", "0 AS label"),
        col("label") + 1,
    )
    assert_same_rows(labels_df, [(node, node) for node in range(chain_length + 1)])
    assert count_scratch_dirs() - initial_count <= graph.STEPS_PER_MERGE
