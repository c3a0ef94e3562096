"""Jobs that build the dictionary of monitored terms.

Each run writes a new version of its table; readers use the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lower, regexp_replace

from watchglass.jobs.loaders import REJECTED_LINES_SCHEMA
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import sanction_lists
from watchglass.operators.dictionary import (
    add_sanctioned_names,
    merge_dictionary_lines,
    parse_dictionary_lines,
)
from watchglass.scratch import materialize
from watchglass.session import run_concurrently
from watchglass.sinks.batches import BatchOutput
from watchglass.sources.tables import read_table, read_terms

_TERMS_SCHEMA = "term_key string, term string, entity_type string, frequency int"
_LIST_ENTRIES_SCHEMA = """line_id bigint, list_code string, entity_id string, entity_name string, entity_type string,
    jurisdiction string, is_sanctioned boolean, risk_level string"""
_MERGED_LISTS_SCHEMA = """name_key string, entity_id string, entity_name string, entity_type string, list_code string,
    entry_count bigint, dictionary_line string"""


def load_sanction_lists(
    spark: SparkSession, sanction_lines: DataFrame, out: str
) -> JobResult:
    """Parse the three sanctions list formats into typed entities and quarantine incomplete lines."""
    parsed_df = materialize(sanction_lists.parse_lists(sanction_lines))
    entries_output = BatchOutput(spark, f"{out}/list_entries", _LIST_ENTRIES_SCHEMA)
    quarantine = BatchOutput(spark, f"{out}/rejected_list_lines", REJECTED_LINES_SCHEMA)
    writes = {
        "entries": lambda: entries_output.replace(sanction_lists.entries(parsed_df)),
        "rejected": lambda: quarantine.replace(
            parsed_df.where(col("reason").isNotNull())
        ),
    }
    metrics = run_concurrently(spark, writes)
    return finish_job(entries_output.latest(), metrics, quarantine.latest())


def merged_lists_output(spark: SparkSession, out: str) -> BatchOutput:
    """Return the versioned sanctions dictionary table under ``out``, with one row per name."""
    return BatchOutput(spark, f"{out}/sanctioned_entities", _MERGED_LISTS_SCHEMA)


def build_sanctions_dictionary(
    spark: SparkSession, sanction_lines: DataFrame, out: str
) -> JobResult:
    """Deduplicate the sanctions lists by normalised name and write them as a name|type|id dictionary."""
    load_result = load_sanction_lists(spark, sanction_lines, out)
    merged_output = merged_lists_output(spark, out)
    unique_count = merged_output.replace(
        sanction_lists.deduplicate_by_name(load_result.rows)
    )
    BatchOutput(
        spark, f"{out}/sanctions_dictionary", "dictionary_line string", "text"
    ).replace(merged_output.latest())
    return finish_job(
        merged_output.latest(),
        {**load_result.figures, "unique_entries": unique_count},
        load_result.rejected,
    )


def load_dictionary(
    spark: SparkSession,
    dictionary_lines: DataFrame,
    out: str,
    term_column: int = 0,
    type_column: int = 1,
    frequency_column: int = 2,
) -> JobResult:
    """Load dictionary files into one table of terms. Later lines overwrite earlier ones for the same term."""
    observation = Observation()
    reason = col("reason")
    parsed_df = parse_dictionary_lines(
        dictionary_lines, (term_column, type_column, frequency_column)
    ).observe(
        observation,
        count_if(reason.isNull()).alias("loaded_lines"),
        count(reason).alias("skipped_lines"),
    )
    table = BatchOutput(
        spark,
        f"{out}/dictionary",
        f"{_TERMS_SCHEMA}, list_ref string, line_count bigint",
    )
    term_count = table.replace(merge_dictionary_lines(parsed_df))
    return finish_job(table.latest(), {**observation.get, "terms": term_count})


def extend_dictionary(
    spark: SparkSession, dictionary: str, entity_updates: str, out: str
) -> JobResult:
    """Write a copy of the dictionary extended with all sanctioned names, and log the added terms as text."""
    table = BatchOutput(spark, f"{out}/dictionary", f"{_TERMS_SCHEMA}, outcome string")
    updates_df = read_table(spark, entity_updates, "entity_updates")
    term_count = table.replace(
        add_sanctioned_names(read_terms(spark, dictionary), updates_df)
    )

    added_terms_log = BatchOutput(spark, f"{out}/added_terms", "line string", "text")
    line = concat_ws("\t", regexp_replace("term", r"[\t-\r]", " "), "entity_type")
    added_df = (
        table.latest().where(col("outcome") == "added").select(line.alias("line"))
    )
    logged_df = added_terms_log.read().toDF("logged")
    appended_count = added_terms_log.append(
        added_df.join(logged_df, lower("line") == lower("logged"), "left_anti")
    )
    return finish_job(table.latest(), {"terms": term_count, "appended": appended_count})
