"""Pass-through detection: funds that a party receives and forwards within one day."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, upper

from watchglass.functions.text import null_to_empty
from watchglass.functions.times import event_ms
from watchglass.hooks.window_rules import WindowRule

ACCOUNT_KEY = ["party_id", "currency"]

# A segment summarizes consecutive payments from a zero balance; this SQL builds one for a single payment.
# ``unmet`` is the outflow not covered by the balance, and ``rise`` is the maximum cumulative net inflow.
_SEGMENT_EXPRESSIONS = {
    "payments": "1L",
    "received": "greatest(amount, 0)",
    "sent": "greatest(-amount, 0)",
    "passed": "0D",
    "balance": "greatest(amount, 0)",
    "unmet": "greatest(-amount, 0)",
    "peak": "greatest(amount, 0)",
    "rise": "greatest(amount, 0)",
}


def filter_transfers(payments: DataFrame) -> DataFrame:
    """Return positive-amount payments between different parties, with their event time. Supports streaming."""
    return payments.where(
        (col("amount") > 0) & (col("sender_id") != col("receiver_id"))
    ).select(
        "msg_id",
        "sender_id",
        "receiver_id",
        "amount",
        upper(null_to_empty("currency")).alias("currency"),
        event_ms().alias("timestamp_ms"),
    )


def to_ledger_entries(payments: DataFrame) -> DataFrame:
    """Unpivot each payment to one row per ``party_id``, with counterparty ``other_id``. Sent amounts are negative."""
    entries = expr(
        "stack(2, receiver_id, sender_id, amount, sender_id, receiver_id, -amount)"
    )
    other_columns = payments.drop("sender_id", "receiver_id", "amount").columns
    return payments.select(
        *other_columns, entries.alias("party_id", "other_id", "amount")
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    count = 0
    received = sent = forwarded = balance = shortfall = peak = max_net_inflow = 0.0
    for batch in batches:
        for segment in batch.to_pylist():
            covered = min(balance, segment["unmet"])
            peak = max(peak, segment["peak"], balance + segment["rise"])
            max_net_inflow = max(max_net_inflow, received - sent + segment["rise"])
            count = count + segment["payments"]
            received = received + segment["received"]
            sent = sent + segment["sent"]
            forwarded += segment["passed"] + covered
            balance = balance - covered + segment["balance"]
            shortfall += segment["unmet"] - covered
    yield count, received, sent, forwarded, balance, shortfall, peak, max_net_inflow


def _compute_pass_through(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for count, received, sent, forwarded, _, _, peak, _ in _merge_segments(batches):
        if forwarded > 0:
            # Cap the forwarded amount: floating-point rounding could push it above the received or sent total.
            yield count, received, sent, min(forwarded, received, sent), peak


# Starting from zero, inflows add to the balance and outflows count as pass-through up to the available balance.
PASS_THROUGH_RULE = WindowRule(
    _compute_pass_through,
    reads=[f"{sql} AS {name}" for name, sql in _SEGMENT_EXPRESSIONS.items()],
    columns="""payment_count bigint, amount_received double, amount_sent double, amount_passed double,
        peak_balance double""",
    condense=_merge_segments,
)
