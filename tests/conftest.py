from __future__ import annotations

import pytest

from tests.support import make_input_df
from watchglass.operators.skew import HOT_KEY_ROWS_CONF
from watchglass.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs by disabling broadcast joins and lowering the hot-key threshold."""
    configure(
        {
            HOT_KEY_ROWS_CONF: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )


@pytest.fixture
def few_partitions(configure):
    """Reduce shuffle partitions. Streaming opens a state store per partition, which dominates small tests' runtime."""
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one Parquet file to a source table, with increasing IDs, and returns its path."""
    written_rows = []

    def append_rows(table: str, *rows: dict) -> str:
        path = str(tmp_path / f"{table}.parquet")
        make_input_df(spark, table, list(rows), len(written_rows) + 1).coalesce(
            1
        ).write.mode("append").parquet(path)
        written_rows.extend(rows)
        return path

    return append_rows
