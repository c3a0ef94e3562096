"""Shared test helpers for building input DataFrames, creating DuckDB views and comparing rows."""

from __future__ import annotations

import io
import math
import os
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchglass.functions.times import epoch_ms
from watchglass.schemas import TABLE_SCHEMAS
from watchglass.streaming.runner import StreamSettings

T0 = epoch_ms("2025-03-01 00:00:00")
CATCH_UP = StreamSettings(until="caught-up", retries=0)
DRAIN = StreamSettings(until="drained", retries=0)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``dataset_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(dataset_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def ms_to_datetime(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, timezone.utc)


def make_input_df(
    spark: SparkSession, table_name: str, rows: list[dict], first_id: int = 1
) -> DataFrame:
    """Build a DataFrame with an input table's schema from partial rows.

    By default, IDs are sequential, ``ingest_time`` is the event time (no earlier than ``T0``),
    ``char_pos`` is 0 and all other columns are null.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    rows_with_defaults = [
        {
            schema.names[0]: row_id,
            "ingest_time": ms_to_datetime(max(row.get("timestamp_ms") or 0, T0)),
            "char_pos": 0,
            **row,
        }
        for row_id, row in enumerate(rows, first_id)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema)), schema
    ).coalesce(2)


def make_mention(entity: str | None, offset_ms: int, **extra_fields) -> dict:
    return {"entity": entity, "timestamp_ms": T0 + offset_ms, **extra_fields}


def read_query_state(
    spark: SparkSession, output_dir: str, query_name: str, **options
) -> DataFrame:
    """Read the state store of the last stateful operator in a job's streaming query."""
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{output_dir}/checkpoints/{query_name}")
    )


def fail_after(monkeypatch, target_class: type, method_name: str, times: int) -> None:
    """Patch a write method so that its first ``times`` calls complete and then raise.

    This simulates a job crashing after the write but before the checkpoint is committed.
    """
    original = getattr(target_class, method_name)
    failures = iter(range(times))

    def call_then_fail(*args):
        result = original(*args)
        if next(failures, None) is not None:
            raise OSError("failure made up for the test")
        return result

    monkeypatch.setattr(target_class, method_name, call_then_fail)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, dataset_dir: str) -> None:
    connection = connect_duckdb(dataset_dir)
    actual_table = actual_df.toArrow()
    expected = connection.sql(sql)
    actual = connection.from_arrow(actual_table)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert_same_rows(actual_table, expected.to_arrow_table())


def _sort_key(row: tuple) -> tuple:
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return (
        repr([value for value in row if not isinstance(value, float)]),
        rounded_floats,
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
