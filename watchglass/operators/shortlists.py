"""Per-group Pareto frontiers of payments by amount and risk score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from watchglass.functions.text import null_to_empty
from watchglass.functions.times import event_ms
from watchglass.hooks.summaries import Summary

GROUP_KEYS = ["transaction_type", "currency"]


def filter_reviewable_payments(payments: DataFrame) -> DataFrame:
    """Keep positive-amount payments, add event time and fill null group keys and risk scores. Supports streaming."""
    return payments.where(col("amount") > 0).withColumns(
        {
            "timestamp_ms": event_ms(),
            "transaction_type": null_to_empty("transaction_type"),
            "currency": upper(null_to_empty("currency")),
            "risk_score": coalesce("risk_score", lit(0.0)),
        }
    )


class ParetoFrontier(Summary):
    """Mergeable summary of a group's non-dominated payments, including ties.

    A payment dominates another if it is at least as high in both amount and risk, and higher in one.
    A payment dominated in a subset is also dominated in the full group, so the summary stores only
    the current frontier and ``group_count``, the number of payments processed.
    """

    reads = ("msg_id", "transaction_id", "receiver_id", "amount", "risk_score")
    columns = """msg_id bigint, transaction_id string, receiver_id string, amount double, risk_score double,
        group_count bigint"""

    def add(self, summary: pa.Table | None, batch: pa.Table) -> pa.Table:
        frontier = _compute_pareto_frontier(batch, batch.num_rows)
        return frontier if summary is None else self.merge(summary, frontier)

    def merge(self, left: pa.Table, right: pa.Table) -> pa.Table:
        group_count = sum(
            summary["group_count"][0].as_py() for summary in (left, right)
        )
        return _compute_pareto_frontier(
            pa.concat_tables([left, right], promote_options="default").drop_columns(
                "group_count"
            ),
            group_count,
        )

    def finish(self, summary: pa.Table) -> pa.Table:
        return summary


def _compute_pareto_frontier(payments: pa.Table, group_count: int) -> pa.Table:
    """Scan by descending amount, keeping payments that set a new maximum risk and their ties on both values."""
    amount, risk = (payments[name].to_numpy() for name in ("amount", "risk_score"))
    order = np.lexsort((-risk, -amount))
    amount, risk = amount[order], risk[order]
    is_new_max = np.diff(np.maximum.accumulate(risk), prepend=-np.inf) > 0
    running_argmax = np.maximum.accumulate(
        np.where(is_new_max, np.arange(len(order)), 0)
    )
    frontier_idx = order[
        (amount == amount[running_argmax]) & (risk == risk[running_argmax])
    ]
    return payments.take(frontier_idx).append_column(
        "group_count", pa.array(np.full(len(frontier_idx), group_count))
    )
