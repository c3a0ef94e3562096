"""Tests for idempotent batch writes, keyed tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.support import assert_same_rows
from watchglass import files, scratch
from watchglass.operators.ordering import last_per_key
from watchglass.session import run_concurrently
from watchglass.sinks.batches import BatchOutput
from watchglass.sinks.keyed import KeyedTable, create_upsert_table


def test_batch_write_is_idempotent(spark, tmp_path):
    output = BatchOutput(spark, str(tmp_path), "id bigint")
    assert output.read().count() == 0
    assert [
        output.write(spark.range(size), batch_id)
        for size, batch_id in ((2, 0), (3, 1), (3, 1))
    ] == [2, 3, 3]
    assert (
        output.read().count(),
        output.latest().count(),
        output.latest(before=1).count(),
    ) == (5, 3, 2)
    assert (output.append(spark.range(0)), output.numbers()) == (0, [0, 1])
    assert (output.replace(spark.range(0)), output.latest().count()) == (0, 0)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    output = BatchOutput(spark, str(tmp_path), "id bigint")
    output.write(spark.range(1), 0)
    with pytest.raises(PySparkException):
        output.write(spark.range(100).where(assert_true(col("id") < 99).isNull()), 1)
    assert output.numbers() == [0] and spark.read.parquet(str(tmp_path)).count() == 1


def test_replace_deletes_only_batches_from_current_run(spark, tmp_path):
    BatchOutput(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    output = BatchOutput(spark, str(tmp_path), "id bigint")
    for batch_id in (1, 2, 5):
        output.replace(spark.range(1), batch_id)
    assert output.numbers() == [0, 2, 5]


def test_keyed_table_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    schema = "key bigint, version int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        lambda df: last_per_key(df, ["key"], ["version"]),
        2,
    )
    expected_state = {}
    for batch_id in range(5):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1).select(
            col("id").alias("key"), lit(batch_id).alias("version")
        )
        assert table.upsert(batch_df, batch_id) == table.upsert(batch_df, batch_id) == 2
        assert_same_rows(table.read(before=batch_id), list(expected_state.items()))
        expected_state |= {batch_id: batch_id, batch_id + 1: batch_id}
    assert_same_rows(table.read(), list(expected_state.items()))
    assert_same_rows(table.read(keys=spark.range(4, 5).toDF("key")), [(4, 4)])
    assert (table.snapshots.numbers(), table.changes.numbers()) == ([1, 3], [2, 3, 4])


def test_compaction_rewrites_only_buckets_with_changed_or_expired_rows(spark, tmp_path):
    def make_versioned_df(start: int, end: int, version: int):
        return spark.range(start, end).select(
            col("id").alias("key"), lit(version).alias("version")
        )

    def list_buckets(snapshot_id: int) -> set[str]:
        return {
            path.name
            for path in tmp_path.glob(f"table/snapshots/*{snapshot_id}/bucket=*")
        }

    def open_table() -> KeyedTable:
        return create_upsert_table(
            spark,
            str(tmp_path / "table"),
            "key bigint, version int",
            ["key"],
            ["version"],
        )

    table = open_table()
    removals = BatchOutput(spark, str(tmp_path / "removals"), "key bigint")
    table.upsert(make_versioned_df(0, 500, 1), 0)
    table.compact(0)
    table.upsert(make_versioned_df(7, 8, 2), 1)
    is_expired = col("key").isin(7, 8) & (col("version") < 2)
    assert (
        table.compact(1, is_expired, removals)
        == table.compact(1, is_expired, removals)
        == 1
    )
    assert_same_rows(removals.read(), [(8,)])
    assert_same_rows(
        table.read(), [(key, 1 + (key == 7)) for key in range(500) if key != 8]
    )
    assert (len(list_buckets(0)), len(list_buckets(1)), table.may_hold(is_expired)) == (
        16,
        2,
        False,
    )
    assert len(table.read(keys=spark.range(7, 8).toDF("key")).inputFiles()) == 1

    table.compact(2, col("key") == 7)
    assert (len(list_buckets(0)), table.superseded()) == (14, [])
    reopened = open_table()
    reopened.compact(3, col("key") == 9)
    assert reopened.superseded() == [
        f"{tmp_path}/table/snapshots/batch=00000001/{name}" for name in list_buckets(2)
    ]
    assert len(list_buckets(1)) == 2


def test_scope_cleans_up_only_its_own_scratch_dirs(spark):
    unscoped_dir = scratch.create_scratch_dir(spark)
    with scratch.scope(spark):
        scoped_dirs = [
            scratch.create_scratch_dir(spark),
            *run_concurrently(
                spark, {"a": lambda: scratch.create_scratch_dir(spark)}
            ).values(),
        ]
        assert all(files.exists(spark, path) for path in scoped_dirs)
    assert files.exists(spark, unscoped_dir) and not any(
        files.exists(spark, path) for path in scoped_dirs
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))
