"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve du fa gi".split(),
    "bb": "sch ung ber ött zwe äch pfl ißt end erz".split(),
    "cc": "да ны ко ви жу ло ще мя ры бэ".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score size copies count fingerprint node component_id statistics label words rank role_ target weight"
    " content draw in_target block doc cell home n_words n_tokens item_id kind part chat message _salt"
).split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(partitions)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    """Generate words with a prose-like distribution: a few frequent short words and many rare long ones."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4, 4])))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def reference_component_ids(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    component_ids = list(range(num_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
