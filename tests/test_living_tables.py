"""Tests for tables maintained incrementally by streaming jobs: the network, registered CDC tables and the expiring lookup."""

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from functools import partial
from pathlib import Path
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, get

from tests.support import (
    CATCH_UP,
    DRAIN,
    T0,
    assert_same_rows,
    fail_after,
    ms_to_datetime,
    make_mention,
    collect_tuples,
)
from watchglass.functions.times import DAY, MINUTE
from watchglass.jobs import change_log, dimensions, retention
from watchglass.operators.registry import Registration, Registry
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sinks.keyed import KeyedTable
from watchglass.sinks.network_tables import NetworkTables
from watchglass.streaming.refresh import AppendOnlyRegistry
from watchglass.streaming.runner import StreamSettings

pytestmark = pytest.mark.usefixtures("few_partitions")

ORDERS_REGISTRATION = Registration("shop", "orders", "id string, total double")


def test_network_counts_distinct_documents_and_neighbours_and_retry_is_idempotent(
    spark, deliver, out, monkeypatch
):
    def make_document(source_id: str | None, day: int, *entities: str) -> list[dict]:
        return [
            make_mention(entity, day * DAY + MINUTE, source_id=source_id)
            for entity in entities
        ]

    mentions_path = deliver(
        "mentions",
        *make_document("d", 0, "a", "b"),
        *make_document("e", 0, "a", "c"),
        *make_document(None, 1, "alone"),
    )
    first_day_edges = [("a", target, 1, 1, 0.5, T0, T0 + DAY, 2, 1) for target in "bc"]
    assert_same_rows(
        dimensions.update_network(spark, mentions_path, out, CATCH_UP).rows,
        first_day_edges,
    )

    deliver(
        "mentions",
        *make_document("d", 1, "a", "b", "a"),
        *make_document("f", 1, "a", "b"),
        *make_document("late", 0, "a", "z"),
    )
    fail_after(monkeypatch, KeyedTable, "upsert", times=1)
    with pytest.raises(StreamingQueryException):
        dimensions.update_network(spark, mentions_path, out, DRAIN)
    assert_same_rows(NetworkTables(spark, out).read(), first_day_edges)
    assert_same_rows(
        dimensions.update_network(spark, mentions_path, out, DRAIN).rows,
        [
            ("a", "b", 3, 2, 0.6, T0, T0 + 2 * DAY, 2, 1),
            ("a", "c", 1, 1, 0.2, T0, T0 + DAY, 2, 1),
            ("a", "a", 1, 1, 0.2, T0 + DAY, T0 + 2 * DAY, 2, 2),
            ("b", "a", 1, 1, 1.0, T0 + DAY, T0 + 2 * DAY, 1, 2),
        ],
    )
    degrees_df = (
        NetworkTables(spark, out).entities.read().select("entity", "network_degree")
    )
    assert_same_rows(degrees_df, [("a", 2), ("b", 1), ("c", 1), ("alone", 0)])
    progress_entries = [
        json.loads(path.read_text())
        for path in Path(out).glob("progress/closed_days/*.json")
    ]
    assert sum(entry["late_rows"] for entry in progress_entries) == 2


def test_continuous_network_job_runs_both_queries_and_cleans_up_intermediate_batches(
    spark, deliver, out
):
    mentions_path = deliver("mentions")
    with ThreadPoolExecutor(1) as executor:
        settings = StreamSettings(trigger_seconds=0, retries=0)
        future = executor.submit(
            dimensions.update_network, spark, mentions_path, out, settings
        )
        while len(spark.streams.active) < 2 and not future.done():
            sleep(0.1)
        try:
            for day in range(4):
                deliver(
                    "mentions",
                    *(
                        make_mention(name, day * DAY + MINUTE, source_id="d")
                        for name in "ab"
                    ),
                )
                for query in sorted(spark.streams.active, key=lambda query: query.name):
                    query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(future.result().rows) == [
        ("a", "b", 3, 1, 1.0, T0, T0 + 3 * DAY, 1, 1)
    ]
    assert len(list(Path(out).glob("state/sightings/batch=*"))) == 2


def make_envelope(
    database: str, table: str, day: int, *data: dict | int, **overrides
) -> dict:
    """Build a synthetic CDC envelope."""
    payload = {
        "database": database,
        "table": table,
        "type": "UPDATE",
        "ts": "7",
        "data": data,
        **overrides,
    }
    return {
        "payload": json.dumps(payload),
        "ingest_time": ms_to_datetime(T0 + day * DAY),
    }


def test_new_tables_and_columns_are_picked_up_while_stream_runs(
    spark, deliver, tmp_path, out, monkeypatch, caplog
):
    extended = [
        ORDERS_REGISTRATION,
        replace(ORDERS_REGISTRATION, columns="items int"),
        Registration("crm", "orders", "code int, total string"),
    ]
    registry_path = tmp_path / "registry.json"
    original_reload = AppendOnlyRegistry.reload
    # The first reload sees a partially written file, and the last sees one that drops a table.
    file_versions = iter(
        [
            "[{",
            *(
                json.dumps([asdict(entry) for entry in entries])
                for entries in (extended, extended[:2])
            ),
        ]
    )
    registry_path.write_text(json.dumps([asdict(ORDERS_REGISTRATION)]))
    monkeypatch.setattr(
        AppendOnlyRegistry,
        "reload",
        lambda self: registry_path.write_text(next(file_versions))
        and original_reload(self),
    )
    row = {"id": "o", "total": "1.5", "items": "2", "code": "5"}
    deliver(
        "change_log",
        make_envelope("shop", "orders", 0, row, old=[{"total": "1"}]),
        make_envelope("crm", "orders", 0, row),
    )
    deliver(
        "change_log",
        make_envelope("shop", "orders", 1, row, {"total": "NaN", "items": "2.5"}),
    )
    changes_path = deliver(
        "change_log",
        make_envelope("crm", "orders", 2, row),
        make_envelope("shop", "orders", 2, row, 7),
    )

    with caplog.at_level(logging.WARNING):
        result = change_log.route_changes(
            spark,
            changes_path,
            out,
            str(registry_path),
            replace(CATCH_UP, batch_limit=1),
        )
    assert caplog.text.count("keeping the one last loaded") == 2
    shop_orders_df = spark.read.option("mergeSchema", True).parquet(
        f"{out}/tables/shop/orders"
    )
    assert_same_rows(
        shop_orders_df.select(
            "msg_id",
            "record_key",
            "total",
            "items",
            get("old_values", 0)["field_value"],
        ),
        [(1, "o", 1.5, None, "1"), (3, "o", 1.5, 2, None), (3, None, 0.0, 0, None)],
    )
    crm_orders_df = result.rows.where("database_name = 'crm'")
    assert collect_tuples(crm_orders_df) == [
        (4, 0, "crm", "orders", "UPDATE", 7, "5", "1.5", None)
    ]
    assert_same_rows(
        result.rejected.select("msg_id", "reason"),
        [(2, "other database or table"), (5, "bad data")],
    )
    with pytest.raises(ValueError, match="only add"):
        change_log.route_changes(
            spark,
            changes_path,
            out,
            [replace(ORDERS_REGISTRATION, columns="id string, total int")],
            CATCH_UP,
        )


def test_registration_applies_to_changes_ingested_from_its_effective_date(
    spark, deliver, out
):
    column_registration = Registration("shop", "orders", "n int", "2025-03-03 00:00:00")
    registry = [
        replace(ORDERS_REGISTRATION, since="2025-03-02 00:00:00"),
        column_registration,
    ]
    changes_path = deliver(
        "change_log",
        *(
            make_envelope("shop", "orders", day, {"id": "o", "n": "1"})
            for day in range(3)
        ),
    )
    routed_df = change_log.route_changes(spark, changes_path, out, registry, DRAIN).rows
    assert_same_rows(
        routed_df.select("msg_id", "total", "n"), [(2, 0.0, None), (3, 0.0, 1)]
    )


def test_routing_fails_when_registry_is_missing(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="no registry"):
        change_log.route_changes(
            spark, str(tmp_path), out, str(tmp_path / "absent.json"), DRAIN
        )


@pytest.mark.parametrize(
    "more", [{"columns": "Total int"}, {"columns": "op string"}, {"table": "../orders"}]
)
def test_registry_rejects_conflicting_and_unsafe_names(spark, more):
    with pytest.raises(ValueError):
        Registry([ORDERS_REGISTRATION, replace(ORDERS_REGISTRATION, **more)])


def listing(entity_id: str, offset_ms: int, **overrides) -> dict:
    entity_fields = {
        "entity_id": entity_id,
        "entity_name": f"name of {entity_id}",
        "entity_type": "SANCTIONED_ENTITY",
    }
    return {**entity_fields, "ingest_time": ms_to_datetime(T0 + offset_ms), **overrides}


def test_records_from_earlier_runs_expire_and_each_removal_is_logged_once(
    spark, deliver, out, monkeypatch
):
    def run_retention(*updates: dict) -> list[tuple]:
        settings = replace(CATCH_UP, retries=1, retry_seconds=0)
        result_df = retention.retain_sanctioned(
            spark, deliver("entity_updates", *updates), out, settings
        ).rows
        return sorted(
            collect_tuples(
                result_df.select(
                    "entity_id", col("added_ms") - T0, "listing_count", "lookup_status"
                )
            )
        )

    run_retention(
        *(listing(name, 0) for name in ("back", "gone", "renewed", "renewed"))
    )
    records = run_retention(
        listing("renewed", 90 * DAY),
        listing("gone", 90 * DAY, entity_type="INDIVIDUAL"),
    )
    assert records == [
        ("back", 0, 1, "ACTIVE"),
        ("gone", 0, 1, "ACTIVE"),
        ("renewed", 0, 3, "ACTIVE"),
    ]
    fail_after(monkeypatch, KeyedTable, "compact", times=1)
    assert run_retention(listing("back", 90 * DAY + 1)) == [
        ("back", 0, 1, "REMOVED"),
        ("back", 90 * DAY + 1, 1, "ACTIVE"),
        ("gone", 0, 1, "REMOVED"),
        records[2],
    ]
    assert run_retention(listing("clock", 180 * DAY + 1, entity_type=None))[1:] == [
        ("back", 90 * DAY + 1, 1, "ACTIVE"),
        ("gone", 0, 1, "REMOVED"),
        ("renewed", 0, 3, "REMOVED"),
    ]
    active_files = retention.live_lookup(spark, out).read().inputFiles()
    assert collect_tuples(spark.read.parquet(*active_files).select("entity_id")) == [
        ("back",)
    ]
    assert EntityTables(spark, out).read_names().count() == 3


def test_record_expired_in_same_run_is_purged_from_all_lookup_files(
    spark, deliver, out
):
    for name, day in (("gone", 0), ("stays", 10), ("new", 91)):
        updates_path = deliver("entity_updates", listing(name, day * DAY))
    assert (
        retention.retain_sanctioned(
            spark, updates_path, out, replace(CATCH_UP, batch_limit=1)
        ).figures["removed"]
        == 1
    )
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{out}/live_lookup"
    )
    assert_same_rows(on_disk_df.select("entity_id"), [("new",), ("stays",)])


def test_batch_lookup_drops_records_expired_since_last_run(spark, deliver, out):
    updates_path = deliver(
        "entity_updates", listing("old", 0), listing("new", 30 * DAY)
    )
    for now in ("2025-04-01 00:00:00", "2025-06-01 00:00:00"):
        dimensions.update_sanctioned_lookup(spark, updates_path, out, now)
    assert collect_tuples(
        EntityTables(spark, out).lookup.read().select("entity_id")
    ) == [("new",)]


def test_entity_job_drops_expired_records_on_compaction(
    spark, deliver, out, monkeypatch
):
    monkeypatch.setattr(
        "watchglass.sinks.entity_tables.KeyedTable",
        partial(KeyedTable, snapshot_every=2),
    )
    deliver("entity_updates", listing("old", 0), listing("just in time", 1))
    updates_path = deliver("entity_updates", listing("new", 90 * DAY + 1))
    dimensions.update_entities(
        spark, updates_path, out, replace(CATCH_UP, batch_limit=1)
    )
    assert_same_rows(
        EntityTables(spark, out).lookup.read().select("entity_id"),
        [("just in time",), ("new",)],
    )
