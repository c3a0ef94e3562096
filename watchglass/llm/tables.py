"""Readers for the corpus tables in a data directory, and the fold held out from model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from watchglass.sources.tables import is_small, table_path

NUM_FOLDS = 5
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a size.

    The JVM and the Python worker each hold several copies of a batch, which costs more than processing it.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(8 * 2**20))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it to use every core if it is small and has fewer files than cores."""
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if is_small(docs) and len(docs.inputFiles()) < parallelism
        else docs
    )


def is_held_out() -> Column:
    """Return a predicate for the held-out fold, a deterministic fifth of all doc_ids."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
