"""Company-level reports on complaints and received payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from watchglass.functions.names import trim_and_lowercase_name, normal_name
from watchglass.functions.text import any_non_empty, null_to_empty
from watchglass.functions.times import DAY, event_ms, floor_to, ingest_ms, parse_day
from watchglass.operators.ordering import (
    first_per_key,
    running_min,
    ordered_scan,
    total,
)
from watchglass.schemas import INGEST_ORDER


def summarize_name_variants(complaints: DataFrame, payments: DataFrame) -> DataFrame:
    """Return per-feed row counts, the spelling count and the most frequent spelling for each normalised name."""
    occurrences = complaints.select(
        col("company").alias("spelling"), lit(True).alias("is_complaint")
    ).union(payments.select("receiver_name", lit(False)))
    spellings = occurrences.groupBy("spelling").agg(
        count("*").alias("uses"), count_if("is_complaint").alias("complaints")
    )
    sort_key = when(col("spelling").isNotNull(), struct(-col("uses"), "spelling"))
    return spellings.groupBy(normal_name("spelling").alias("normal_name")).agg(
        F.sum("complaints").alias("complaint_count"),
        F.sum(col("uses") - col("complaints")).alias("payment_count"),
        count("spelling").alias("spelling_count"),
        F.min(sort_key)["spelling"].alias("usual_spelling"),
    )


def build_scorecard(complaints: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute complaint volume, handling and severity metrics per company, deduplicating records by ID."""

    def compute_yes_rate(answer_col: str) -> Column:
        return avg(
            when(col(answer_col) == "Yes", 1.0).when(col(answer_col) == "No", 0.0)
        )

    def deduplicate_and_group(
        df: DataFrame, id_col: str, name_col: str, *extra_cols: str
    ):
        # Give each row with a null ID its own key so that deduplication keeps them all.
        fallback_key = when(col(id_col).isNull(), col("msg_id")).alias("own_key")
        keyed = df.select(id_col, fallback_key, *INGEST_ORDER, name_col, *extra_cols)
        return first_per_key(keyed, [id_col, "own_key"], INGEST_ORDER).groupBy(
            normal_name(name_col).alias("company")
        )

    metric_cols = ("timely_response", "consumer_disputed", "severity_score")
    complaint_stats = deduplicate_and_group(
        complaints, "complaint_id", "company", *metric_cols
    ).agg(
        count("*").alias("complaint_count"),
        compute_yes_rate("timely_response").alias("timely_rate"),
        compute_yes_rate("consumer_disputed").alias("dispute_rate"),
        avg("severity_score").alias("mean_severity"),
    )
    payment_counts = deduplicate_and_group(
        payments, "transaction_id", "receiver_name"
    ).agg(count("*").alias("payment_count"))
    return (
        complaint_stats.where(col("company") != "")
        .join(payment_counts, "company", "left")
        .withColumn(
            "complaints_per_thousand",
            1000 * col("complaint_count") / col("payment_count"),
        )
        .fillna(0, ["payment_count"])
    )


def compute_completeness(complaints: DataFrame) -> DataFrame:
    """Count complaints with text, issue or location data, and with bad or mismatched dates, per submission channel."""
    reported_day = parse_day(col("complaint_date"))
    return complaints.groupBy(
        null_to_empty("submission_channel").alias("submission_channel")
    ).agg(
        count("*").alias("row_count"),
        count_if(any_non_empty("complaint_text")).alias("with_text"),
        count_if(any_non_empty("complaint_text", "specific_issue", "issue_type")).alias(
            "with_any_issue"
        ),
        count_if(any_non_empty("state_code", "zip_code")).alias("with_any_place"),
        count_if(reported_day.isNull()).alias("bad_date_count"),
        count_if(reported_day != floor_to(event_ms(), DAY)).alias(
            "date_mismatch_count"
        ),
    )


def build_running_profiles(
    complaints: DataFrame, previous_profiles: DataFrame | None = None
) -> DataFrame:
    """Return the company's cumulative profile after each complaint, in ingestion order.

    ``previous_profiles`` holds the latest profile of each company with earlier complaints.
    """
    increments = complaints.where(col("company").isNotNull()).select(
        "company",
        *INGEST_ORDER,
        lit(1).alias("complaint_count"),
        coalesce("severity_score", lit(0.0)).alias("severity_sum"),
        ingest_ms().alias("first_seen_ms"),
    )
    if previous_profiles is not None:
        # Seed the running totals with the previous profile, which sorts first because its ingestion time is null.
        initial_state = previous_profiles.select(
            "company", "complaint_count", "severity_sum", "first_seen_ms"
        )
        increments = increments.unionByName(initial_state, allowMissingColumns=True)
    running_totals = ordered_scan(increments, ["company"], INGEST_ORDER).before(
        count=total(col("complaint_count")),
        severity=total(col("severity_sum")),
        seen=running_min(col("first_seen_ms")),
    )
    complaint_count = col("count") + 1
    severity_sum = col("severity") + col("severity_sum")
    return (
        running_totals.rows()
        .where(col("msg_id").isNotNull())
        .select(
            "msg_id",
            "company",
            complaint_count.alias("complaint_count"),
            (severity_sum / complaint_count).alias("average_severity"),
            least("seen", "first_seen_ms").alias("first_seen_ms"),
            severity_sum.alias("severity_sum"),
        )
    )


def to_complaint_events(complaints: DataFrame) -> DataFrame:
    """Convert complaints to events with a ``company_key`` and event time. Supports streaming."""
    events = complaints.select(
        trim_and_lowercase_name("company").alias("company_key"),
        event_ms().alias("event_ms"),
        "msg_id",
        "complaint_id",
    )
    return events.where(col("company_key") != "")


def to_payment_events(payments: DataFrame) -> DataFrame:
    """Convert payments to events with a ``company_key``, event time and additive counts. Supports streaming."""
    events = payments.select(
        trim_and_lowercase_name("receiver_name").alias("company_key"),
        event_ms().alias("event_ms"),
        lit(1).cast("long").alias("payment_count"),
        col("is_suspicious").eqNullSafe(True).cast("long").alias("suspicious_count"),
    )
    return events.where(col("company_key") != "")
