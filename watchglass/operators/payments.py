"""Payment attribute extraction and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    upper,
)

from watchglass.functions.json_fields import (
    as_integer,
    as_number,
    as_string,
    parse_json_object,
)
from watchglass.functions.text import key_values, null_to_empty
from watchglass.functions.times import (
    event_ms,
    event_time_source,
    partition_day,
    time_text,
)

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def with_event_time(payments: DataFrame) -> DataFrame:
    """Add the event time as epoch milliseconds, partition date (``dt``) and text, plus its source column."""
    return payments.withColumns(
        {
            "event_ms": event_ms(),
            "time_source": event_time_source(),
            "dt": partition_day(event_ms()),
            "event_text": time_text(event_ms()),
        }
    )


def explode_device_attributes(payments: DataFrame) -> DataFrame:
    """Explode ``device_info`` into one row per payment and attribute key."""
    return payments.select(
        "msg_id", explode(key_values("device_info")).alias("attr_key", "attr_value")
    )


def parse_location_fields(payments: DataFrame) -> DataFrame:
    """Parse each payment's JSON location. Missing or invalid fields default to 0 or null."""
    location = parse_json_object(
        "location_data", ["lat", "long", "accuracy", "town", "extra"]
    )
    extra = parse_json_object(as_string(col("place.extra")), ["terminal"])
    return (
        payments.withColumn("place", location)
        .withColumn("extra", extra)
        .select(
            "msg_id",
            col("place").isNotNull().alias("is_object"),
            coalesce(as_number(col("place.lat")), lit(0.0)).alias("latitude"),
            coalesce(as_number(col("place.long")), lit(0.0)).alias("longitude"),
            coalesce(as_integer(col("place.accuracy")), lit(0)).alias("accuracy"),
            as_string(col("place.town")).alias("town"),
            as_string(col("extra.terminal")).alias("terminal"),
        )
    )


def compute_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate amount quantiles per transaction type, merchant category and currency using mergeable sketches."""
    groups = payments.where(col("amount").isNotNull()).groupBy(
        null_to_empty("transaction_type").alias("transaction_type"),
        null_to_empty("merchant_category").alias("merchant_category"),
        upper(null_to_empty("currency")).alias("currency"),
    )
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return groups.agg(
        count("*").alias("payment_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
