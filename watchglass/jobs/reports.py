"""Job that writes the result of a predefined query."""

from __future__ import annotations

import importlib

from pyspark.sql import SparkSession

from watchglass.jobs.result import JobResult, finish_job
from watchglass.sinks.batches import BatchOutput


def write_report(spark: SparkSession, query: str, data_dir: str, out: str) -> JobResult:
    """Run a predefined query, such as risk.entity_risk_scores, and write the result as a new table version."""
    module_name, _, query_name = query.rpartition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"watchglass.plans.{module_name}"), query_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(f"there is no query {query} in watchglass.plans") from error
    report_df = query_fn(spark, data_dir)
    table = BatchOutput(spark, f"{out}/{query_name}", report_df.schema)
    row_count = table.replace(report_df)
    return finish_job(table.latest(), {"rows": row_count})
