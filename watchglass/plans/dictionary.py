"""Queries for the watch term dictionary and its source sanctions lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs import dictionaries
from watchglass.operators import dictionary, sanction_lists
from watchglass.plans.inputs import run, table, terms
from watchglass.scratch import create_scratch_dir


def sanction_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three sanctions list formats into one table of sanctioned entities and their types."""
    lines = table(spark, data_dir, "sanction_lines", spread=True)
    return dictionaries.load_sanction_lists(
        spark, lines, create_scratch_dir(spark)
    ).rows


def sanctions_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sanctioned entities by normalised name and return each with its dictionary line."""
    lines = table(spark, data_dir, "sanction_lines", spread=True)
    return dictionaries.build_sanctions_dictionary(
        spark, lines, create_scratch_dir(spark)
    ).rows


def sanction_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that appear on multiple sanctions lists and flag conflicting entity types."""
    return sanction_lists.overlap(
        sanction_lists.parse_lists(
            table(spark, data_dir, "sanction_lines", spread=True)
        )
    )


def dictionary_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the term table from dictionary files in the four supported layouts."""
    return dictionaries.load_dictionary(
        spark, table(spark, data_dir, "dictionary_lines"), create_scratch_dir(spark)
    ).rows


def dictionary_append_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed dictionary after upserting the names and aliases of sanctioned entities."""
    return run(
        dictionaries.extend_dictionary, spark, data_dir, "watch_terms", "entity_updates"
    ).rows.drop("term")


def dictionary_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deployed dictionary by entity type, with type codes, term counts and frequencies."""
    return dictionary.summarize_by_type(terms(spark, data_dir))


def dictionary_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each deployed term and flag terms whose spelling can never match."""
    complaints, payments = (
        table(spark, data_dir, name, spread=True) for name in ("complaints", "payments")
    )
    return dictionary.count_term_usage(terms(spark, data_dir), complaints, payments)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word frequencies across all complaint narratives."""
    return dictionary.count_word_frequencies(
        table(spark, data_dir, "complaints", spread=True), "complaint_text"
    )


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms per autocomplete request, matched by case-insensitive prefix."""
    return dictionary.complete_prefixes(
        table(spark, data_dir, "term_lookups"), terms(spark, data_dir)
    )


def typed_prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms per autocomplete request, matched by type and case-sensitive prefix."""
    return dictionary.complete_typed_prefixes(
        table(spark, data_dir, "term_lookups"), terms(spark, data_dir)
    )
