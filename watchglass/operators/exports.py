"""Parsers for exported text files, loaded as one row per line.

Each parser returns all lines except headers. ``reason`` is null for valid lines and holds the
rejection reason otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    length,
    lit,
    min_by,
    regexp_replace,
    right,
    sha2,
    split,
    split_part,
    struct,
    substring_index,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from watchglass.functions.arrays import prevent_inlining
from watchglass.functions.delimited import (
    comma_fields,
    fields_by_name,
    get_field_by_name,
)
from watchglass.functions.names import normal_name
from watchglass.functions.numbers import parse_decimal
from watchglass.functions.text import null_to_empty
from watchglass.functions.times import (
    parse_day,
    parse_minute,
    parse_time,
    partition_day,
)
from watchglass.operators.skew import lookup_join

# The fields of a card export, by position.
CARD_FIELDS = (
    "id",
    "card",
    "time",
    "category",
    "amount",
    "merchant",
    "lat",
    "long",
    "flag",
)
_TRAILING_PIPES = r"\|(?<!\|\|)\|*+\z"


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` (excluding the header) and ``delivery``, a hash of its name and content.

    The hash does not depend on the specific line IDs assigned in a run.
    """
    content_hash = F.sum(xxhash64("line_text").cast("decimal(28, 0)"))
    fingerprint = xxhash64("file_name", min_by("line_text", "line_id"), content_hash)
    return lines.groupBy("file_name").agg(
        fingerprint.alias("delivery"), (count("*") - 1).alias("line_count")
    )


def attach_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line as a CSV ``header`` and return the remaining lines with it attached."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        comma_fields(min_by("line_text", "line_id")).alias("header"),
    )
    return (
        lookup_join(lines, headers, ["file_name"])
        .where(col("line_id") > col("header_id"))
        .drop("header_id")
    )


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Attach headers and split each data line into ``fields``."""
    return attach_headers(lines).withColumn(
        "fields", prevent_inlining(comma_fields("line_text"))
    )


def parse_complaint_fields(lines: DataFrame) -> DataFrame:
    """Parse complaint lines with any schema into a ``data`` map, normalising only the company name."""
    data = transform_values(
        fields_by_name(),
        lambda name, value: when(name == "company", normal_name(value)).otherwise(
            value
        ),
    )
    records = parse_csv_records(lines).select(
        "line_id", "file_name", data.alias("data")
    )
    return records.withColumn("complaint_id", col("data")["complaint_id"])


def parse_sanction_fields(lines: DataFrame) -> DataFrame:
    """Parse sanctions lines with any schema into a ``data`` map. A missing ``id`` defaults to the line's hash."""
    source_id = col("data")["id"]
    return (
        parse_csv_records(lines)
        .withColumn("data", fields_by_name())
        .select(
            "line_id",
            "file_name",
            when(source_id != "", source_id)
            .otherwise(sha2("line_text", 256))
            .alias("id"),
            "data",
        )
    )


def parse_complaints(lines: DataFrame) -> DataFrame:
    """Parse lines into typed complaints. The category is the field before ``issue_type``, regardless of its name."""
    parsed = parse_csv_records(lines).select(
        "line_id",
        "file_name",
        get_field_by_name("complaint_id").alias("complaint_id"),
        get_field_by_name("date").alias("complaint_date"),
        get_field_by_name("company").alias("company"),
        null_to_empty(get_field_by_name("issue_type", shift=-1)).alias(
            "issue_category"
        ),
        null_to_empty(get_field_by_name("issue_type")).alias("issue_type"),
        null_to_empty(get_field_by_name("specific_issue")).alias("complaint_text"),
        null_to_empty(get_field_by_name("state")).alias("state_code"),
    )
    reason = _first_missing_reason(
        complaint_date="no date",
        company="no company",
        complaint_id="no complaint_id",
        timestamp_ms="bad date",
    )
    return parsed.withColumn(
        "timestamp_ms", parse_day(col("complaint_date"))
    ).withColumns({"reason": reason, "company": normal_name("company")})


def parse_card_payments(lines: DataFrame) -> DataFrame:
    """Parse card lines into standard transactions. Card numbers are masked so the full value is never output."""
    fields = {name: get("fields", index) for index, name in enumerate(CARD_FIELDS)}

    def parse_coordinate(text: Column) -> Column:
        return when(text == "", 0.0).otherwise(parse_decimal(text))

    masked_card = when(
        length(fields["card"]) >= 4,
        concat(lit("XXXX-XXXX-XXXX-"), right(fields["card"], lit(4))),
    )
    parsed = (
        attach_headers(lines)
        .withColumn(
            "fields",
            prevent_inlining(
                split(regexp_replace("line_text", _TRAILING_PIPES, ""), r"\|")
            ),
        )
        .select(
            "line_id",
            "file_name",
            fields["id"].alias("transaction_id"),
            parse_time(fields["time"]).alias("timestamp_ms"),
            normal_name(fields["merchant"]).alias("receiver_id"),
            parse_decimal(fields["amount"]).alias("amount"),
            fields["category"].alias("merchant_category"),
            masked_card.otherwise("****").alias("card_number_hash"),
            parse_coordinate(fields["lat"]).alias("latitude"),
            parse_coordinate(fields["long"]).alias("longitude"),
            (fields["flag"] == "1").alias("is_fraud"),
        )
    )
    reason = _first_missing_reason(
        is_fraud="too few fields",
        timestamp_ms="bad time",
        amount="bad amount",
        latitude="bad latitude",
        longitude="bad longitude",
    )
    return parsed.withColumns(
        {
            "receiver_name": col("receiver_id"),
            "currency": lit("GBP"),
            "transaction_type": lit("CARD_PAYMENT"),
            "location_data": to_json(
                struct(col("latitude").alias("lat"), col("longitude").alias("long"))
            ),
            "reason": reason,
        }
    )


def find_peak_minutes(lines: DataFrame) -> DataFrame:
    """Return total and peak-minute card line counts per daily partition ``dt``, breaking ties by earliest minute.

    Lines are grouped by the raw minute string so that each minute is parsed only once. Lines with an
    unparseable minute are reported under a null ``dt``.
    """
    raw_time = split_part("line_text", lit("|"), lit(CARD_FIELDS.index("time") + 1))
    raw_minute_counts = (
        attach_headers(lines)
        .groupBy(substring_index(raw_time, ":", 2).alias("minute"))
        .count()
    )
    minute_counts = raw_minute_counts.withColumn(
        "minute_ms", parse_minute(col("minute"))
    )
    peak = F.min(
        when(col("minute_ms").isNotNull(), struct(-col("count"), "minute_ms", "count"))
    )
    return minute_counts.groupBy(partition_day(col("minute_ms")).alias("dt")).agg(
        F.sum("count").alias("line_count"),
        count("minute_ms").alias("active_minutes"),
        peak["minute_ms"].alias("peak_minute_ms"),
        peak["count"].alias("peak_line_count"),
    )


def _first_missing_reason(**reasons: str) -> Column:
    return coalesce(
        *(when(col(column).isNull(), reason) for column, reason in reasons.items())
    )
