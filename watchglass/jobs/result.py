"""The result type returned by jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output and quarantined rows, read back from storage, and this run's metrics (``figures``)."""

    rows: DataFrame
    figures: Mapping[str, float | None]
    rejected: DataFrame | None = None


def finish_job(
    output_df: DataFrame,
    metrics: Mapping[str, float | None],
    rejected_df: DataFrame | None = None,
) -> JobResult:
    """Log a job's metrics and return its result."""
    log.info("job finished: %s", dict(metrics))
    return JobResult(output_df, dict(metrics), rejected_df)
