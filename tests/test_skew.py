"""Test that skew-safe joins and scans match their standard Spark equivalents and distribute hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tests.support import assert_same_rows, physical_plan
from watchglass.operators.ordering import (
    running_max,
    running_min,
    ordered_scan,
    row_count,
    total,
)
from watchglass.operators.skew import (
    apply_bloom_filter,
    grid_join,
    detect_hot_keys,
    lookup_join,
    bloom_anti_join,
)
from watchglass.scratch import materialize


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where about a third of the rows share a hot key and a sixth have a null key."""
    rng = random.Random(1)
    keys = ["hot", "hot", None]
    rows = [
        (
            row_id,
            rng.choice(keys + [f"k{rng.randrange(99)}"] * 3),
            rng.randrange(4),
            rng.choice([None, *range(9)]),
        )
        for row_id in range(900)
    ]
    return spark.createDataFrame(
        rows, "id bigint, key string, time int, value int"
    ).cache()


def largest_partition_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_functions(facts, either_size, keys):
    value = col("value")
    scan = ordered_scan(facts, keys, ["time", "id"]).before(
        n=row_count(), sum=total(value), high=running_max(value)
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = facts.select(
        "*",
        count("*").over(preceding),
        zeroifnull(F.sum(value).over(preceding)),
        F.max(value).over(preceding),
    ).select("*", F.min("id").over(following))
    assert_same_rows(scan.after(low=running_min(col("id"))).rows(), expected_df)


def test_ordered_scan_splits_hot_key_into_blocks_despite_tied_timestamps(
    facts, as_if_large
):
    scan = ordered_scan(
        facts.where("key = 'hot'").withColumn("time", lit(0)), ["key"], ["time", "id"]
    )
    assert scan.data.select("_block").distinct().count() == 4


def test_detect_hot_keys_returns_none_below_threshold(facts):
    assert detect_hot_keys(facts, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, facts, either_size, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("absent", 5)],
        "key string, tag int",
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, ["key"], how)
    )


def test_lookup_join_salts_hot_keys_when_unable_to_broadcast(facts, as_if_large):
    joined_df = lookup_join(
        facts.where("key = 'hot'"),
        facts.groupBy("key").agg(F.max("id").alias("top")),
        ["key"],
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.6


def test_grid_join_distributes_hot_key_across_partitions(spark):
    # Materialize the input, or Spark would optimize the literal join key away.
    df = materialize(
        spark.range(1100).select(lit("key").alias("key"), lit(1100).alias("size"), "id")
    )
    pairs_df = grid_join(df, df.withColumnRenamed("id", "other"), ["key"], "size")
    assert pairs_df.select(
        count("*"), count_distinct(col("id") * 1100 + col("other"))
    ).first() == (1100**2, 1100**2)
    assert largest_partition_share(pairs_df) < 0.35


def test_bloom_anti_join_is_exact_despite_false_positives(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr("watchglass.operators.skew.BLOOM_BLOCKS", 8)
    df = spark.range(1000).selectExpr("nullif(id, 1) AS key")
    excluded_df = spark.range(0, 1000, 5).toDF("key")
    assert 200 < apply_bloom_filter(df, excluded_df, "key").count() < 800
    assert_same_rows(
        bloom_anti_join(df, excluded_df, "key"),
        df.join(excluded_df, "key", "left_anti"),
    )
