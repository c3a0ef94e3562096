"""Parse the three sanctions lists into one table and deduplicate them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from watchglass.functions.delimited import get_field_by_name
from watchglass.functions.entity_types import GENERIC, type_from_wording
from watchglass.functions.names import list_name_key
from watchglass.operators.exports import parse_csv_records
from watchglass.operators.ordering import last_per_key, ordered_scan, row_count

# The lists in order of precedence. The first contains disqualified company directors.
LIST_CODES = ("UKCH", "FCDO", "HMTOFSI")
DIRECTORS_LIST_CODE = "UKCH"
# Description of each list, written to the sanctions_detail column of entity records.
LIST_DETAILS = {
    "UKCH": "UK Companies House Disqualified Director",
    "FCDO": "UK FCDO Sanctions List",
    "HMTOFSI": "UK HMTOFSI Consolidated List",
}


def parse_lists(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header, setting ``reason`` if a required field is missing."""
    is_director = col("list_code") == DIRECTORS_LIST_CODE
    declared_type = type_from_wording(get_field_by_name("ENTITY_TYPE"))
    parsed = parse_csv_records(lines.where(col("list_code").isin(*LIST_CODES))).select(
        "line_id",
        "file_name",
        "list_code",
        when(is_director, get_field_by_name("DIRECTOR_ID"))
        .otherwise(get_field_by_name("ID"))
        .alias("listed_id"),
        get_field_by_name("NAME").alias("entity_name"),
        when(is_director, "INDIVIDUAL").otherwise(declared_type).alias("entity_type"),
        when(is_director, "GB").otherwise("").alias("jurisdiction"),
    )
    reason = when(col("entity_name").isNull(), "no NAME").when(
        is_director & col("listed_id").isNull(), "no DIRECTOR_ID"
    )
    return parsed.withColumn("reason", reason)


def entries(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to sanctioned entities. A missing ID falls back to a per-file sequence number."""
    valid_lines = parsed.where(col("reason").isNull())
    numbered = (
        ordered_scan(valid_lines, ["file_name"], ["line_id"])
        .before(number=row_count())
        .rows()
    )
    return numbered.select(
        "line_id",
        "list_code",
        concat_ws(
            "-", "list_code", coalesce("listed_id", col("number").cast("string"))
        ).alias("entity_id"),
        "entity_name",
        "entity_type",
        "jurisdiction",
        lit(True).alias("is_sanctioned"),
        lit("HIGH").alias("risk_level"),
    )


def build_entity_records(list_entries: DataFrame) -> DataFrame:
    """Build one full record per entity ID from its latest entry, with the list as its source."""
    detail = coalesce(
        *(when(col("list_code") == code, text) for code, text in LIST_DETAILS.items())
    )
    latest = last_per_key(list_entries, ["entity_id"], ["line_id"]).drop("line_id")
    return latest.withColumns(
        {"source_name": col("list_code"), "sanctions_detail": detail}
    ).drop("list_code")


def deduplicate_by_name(list_entries: DataFrame) -> DataFrame:
    """Keep the first entry for each normalised name, by list precedence and then line order."""
    precedence = struct(
        array_position(lit(list(LIST_CODES)), col("list_code")), "line_id"
    )
    first_entry = min_by(
        struct("entity_id", "entity_name", "entity_type", "list_code"), precedence
    )
    return (
        list_entries.groupBy(list_name_key("entity_name").alias("name_key"))
        .agg(first_entry.alias("first"), count("*").alias("entry_count"))
        .select("name_key", "first.*", "entry_count")
        .withColumn(
            "dictionary_line", concat_ws("|", "entity_name", "entity_type", "entity_id")
        )
    )


def overlap(parsed: DataFrame) -> DataFrame:
    """Return the names that appear on multiple lists, flagging conflicting entity types."""
    spellings = (
        parsed.where(col("reason").isNull())
        .groupBy("entity_name", "list_code", "entity_type")
        .count()
    )
    return (
        spellings.groupBy(list_name_key("entity_name").alias("name_key"))
        .agg(
            sort_array(collect_set("list_code")).alias("list_codes"),
            sort_array(collect_set("entity_type")).alias("entity_types"),
            F.sum("count").alias("entry_count"),
            count_distinct("entity_name").alias("spelling_count"),
        )
        .where((size("list_codes") > 1) & (trim("name_key") != ""))
        .withColumn("type_conflict", size(array_remove("entity_types", GENERIC)) > 1)
    )
