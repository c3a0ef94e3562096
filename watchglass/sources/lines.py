"""Read text files as DataFrames with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from watchglass.operators.ordering import ordered_scan, total
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize
from watchglass.sinks.batches import get_latest_version_path


def read_lines(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read the UTF-8 files at ``path`` and number their lines, ordered by file name and then position.

    Large files are read in parallel splits. Lines are numbered within their split and then offset
    by the line count of all preceding splits, so the text itself is never sorted. If ``path`` is a
    job's versioned output directory, only the latest version is read.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(get_latest_version_path(spark, path)).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("tick"),
            col("value").alias("line_text"),
        )
    )
    split_sizes = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.min("tick").alias("first_tick")
    )
    split_offsets = (
        ordered_scan(split_sizes, [], split_keys)
        .before(earlier=total(col("lines")))
        .rows()
    )
    line_id = first_id + col("earlier") + col("tick") - col("first_tick")
    return lookup_join(lines, split_offsets, split_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )
