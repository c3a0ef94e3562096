"""Read Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from watchglass import files
from watchglass.operators.dictionary import get_current_terms
from watchglass.operators.entities import to_name_rows
from watchglass.operators.screening import get_sanctioned_names
from watchglass.operators.skew import estimate_size_bytes
from watchglass.schemas import TABLE_SCHEMAS
from watchglass.scratch import materialize
from watchglass.sinks.batches import get_latest_version_path
from watchglass.sinks.entity_tables import EntityTables
from watchglass.sources.feeds import Feed

# Below this many bytes per core, an input has too few row groups to keep every core busy.
SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, path: str, table: str, *, spread: bool = False
) -> DataFrame:
    """Read ``path`` using the schema declared for ``table``.

    Set ``spread`` before expensive per-row work to repartition a small input across all cores.
    Large inputs keep their existing partitioning.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return repartition_by_id(df) if spread and is_small(df) else df


def is_small(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * SMALL_INPUT_BYTES_PER_CORE
    )


def repartition_by_id(df: DataFrame) -> DataFrame:
    """Repartition by the first column, which is the row ID in every input table."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )


def check_input_fingerprint(
    spark: SparkSession, fingerprint_path: str, input_paths: list[str]
) -> None:
    """Store a hash of the input files' paths, sizes and mtimes; raise ValueError if a stored hash differs."""
    input_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_paths)
    )
    fingerprint = str(
        input_files.select(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )
    if not files.exists(spark, fingerprint_path):
        files.write_text(spark, fingerprint_path, fingerprint)
    elif files.read_text(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"{fingerprint_path} is from a run on other input; use a new folder"
        )


def read_dictionary_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read entries from a watch terms table, or from the latest version written by a dictionary job."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no dictionary at {path}")
    entries = read_table(spark, get_latest_version_path(spark, path), "watch_terms")
    if not entries.inputFiles():
        raise FileNotFoundError(f"no dictionary at {path}")
    return entries


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the active terms from the dictionary at ``path``; raise FileNotFoundError if it is missing."""
    return get_current_terms(read_dictionary_entries(spark, path))


def snapshot_terms(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the active terms so a job can keep using them after the dictionary's files are removed."""
    return materialize(read_terms(spark, path))


def read_sanctioned_names(spark: SparkSession, path: str) -> DataFrame:
    """Read sanctioned names from an entity updates table, or from the output of a job that maintains them."""
    if _is_names_job_output(spark, path):
        return EntityTables(spark, path).read_names().select("name_lc")
    return get_sanctioned_names(read_table(spark, path, "entity_updates"))


def stream_sanctioned_names(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of :func:`read_sanctioned_names`. The result may contain duplicates."""
    if not _is_names_job_output(spark, path):
        return to_name_rows(Feed(spark, path, "entity_updates").stream()).select(
            "name_lc"
        )
    # Missing files are safe to ignore: the upstream job replaces files, and each new file includes the old names.
    reader = spark.readStream.schema("name_lc string").options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return reader.parquet(f"{EntityTables(spark, path).names.path}/*")


def _is_names_job_output(spark: SparkSession, path: str) -> bool:
    return any(
        files.exists(spark, f"{path}/{name}")
        for name in ("checkpoints", "list_entries")
    )
