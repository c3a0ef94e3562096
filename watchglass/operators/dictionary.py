"""Loading, enrichment, statistics and autocomplete for the dictionary of watchlist terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lead,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from watchglass.functions.arrays import evaluate_once
from watchglass.functions.delimited import comma_fields
from watchglass.functions.entity_types import (
    GENERIC,
    SANCTIONED,
    type_code,
    type_description,
    type_name,
)
from watchglass.functions.names import names_and_aliases
from watchglass.functions.text import null_to_empty, trim, words
from watchglass.functions.times import ceil_to
from watchglass.operators.matching import MAX_PHRASE_WORDS, match_phrases
from watchglass.operators.ordering import last_per_key, top_per_key
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize

MAX_COMPLETIONS = 5


def get_current_terms(entries: DataFrame) -> DataFrame:
    """Return the latest entry per ``term_key`` (the lowercased term). A null frequency defaults to 1."""
    keyed = entries.select(
        lower("term").alias("term_key"),
        "entry_id",
        "term",
        "entity_type",
        coalesce("frequency", lit(1)).alias("frequency"),
    )
    return last_per_key(keyed, ["term_key"], ["entry_id"])


def build_term_versions(entries: DataFrame, reload_ms: int) -> DataFrame:
    """Build each term's version history, with validity intervals aligned to dictionary reloads.

    An entry takes effect at the first reload at or after its ``added_time``, or from the start if that is null.
    """
    valid_from = ceil_to(unix_millis("added_time"), reload_ms).alias("valid_from_ms")
    latest_per_reload = entries.groupBy(
        lower("term").alias("term_key"), valid_from
    ).agg(F.max(struct("entry_id", "entity_type")).alias("entry"))
    term_window = Window.partitionBy("term_key").orderBy("valid_from_ms")
    versions = latest_per_reload.withColumns(
        {
            "entry": F.max("entry").over(term_window),
            "valid_to_ms": lead("valid_from_ms").over(term_window),
        }
    )
    return versions.select("term_key", "valid_from_ms", "valid_to_ms", "entry.*")


def parse_dictionary_lines(
    lines: DataFrame, csv_columns: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Parse each line according to its layout, setting ``reason`` if it is rejected.

    Supported layouts are ``term,type,frequency`` with a header, ``term|type|list_ref``, tab-separated
    term and type, and a word list whose lines start with the term. ``csv_columns`` holds the
    zero-based indices of term, type and frequency in a CSV line.
    """
    layout, line = col("layout"), col("line_text")
    first_line_ids = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id")
    )
    csv_fields = evaluate_once(
        comma_fields(line),
        lambda values: array(*(get(values, index) for index in csv_columns)),
    )
    fields = (
        when(layout == "csv", csv_fields)
        .when(layout == "pipe", split(line, r"\|"))
        .when(layout == "tab", split(line, "\t"))
        .when(layout == "words", array(regexp_extract(line, r"\S+", 0), lit(GENERIC)))
    )
    term, entity_type, frequency_or_ref = (
        trim(get("fields", index)) for index in range(3)
    )
    reason = (
        when(col("fields").isNull(), "unknown layout")
        .when((layout == "csv") & (col("line_id") == col("first_line_id")), "header")
        .when(null_to_empty(term) == "", "no term")
        .when(null_to_empty(entity_type) == "", "no type")
    )
    return (
        lookup_join(lines, first_line_ids, ["file_name"])
        .withColumn("fields", fields)
        .select(
            "line_id",
            term.alias("term"),
            entity_type.alias("entity_type"),
            when(
                (layout == "csv") & frequency_or_ref.rlike(r"\A\d{1,9}\z"),
                frequency_or_ref.try_cast("int"),
            )
            .otherwise(1)
            .alias("frequency"),
            when((layout == "pipe") & (frequency_or_ref != ""), frequency_or_ref).alias(
                "list_ref"
            ),
            reason.alias("reason"),
        )
    )


def merge_dictionary_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid lines by lowercased term, keeping the last line for each."""
    latest_entry = max_by(
        struct("term", "entity_type", "frequency", "list_ref"), "line_id"
    )
    return (
        parsed.where(col("reason").isNull())
        .groupBy(lower("term").alias("term_key"))
        .agg(latest_entry.alias("last"), count("*").alias("line_count"))
        .select("term_key", "last.*", "line_count")
    )


def add_sanctioned_names(terms: DataFrame, entity_updates: DataFrame) -> DataFrame:
    """Upsert sanctioned names and aliases into ``terms``; ``outcome`` is kept, overwritten or added."""
    sanctioned_names = (
        entity_updates.where(col("entity_type") == SANCTIONED)
        .select(explode(names_and_aliases()).alias("name"))
        .select(trim("name").alias("name"))
        .where(col("name") != "")
        .groupBy(lower("name").alias("term_key"))
        .agg(F.min("name").alias("name"))
    )
    is_unmatched = col("name").isNull()
    return terms.join(sanctioned_names, "term_key", "full").select(
        "term_key",
        coalesce("term", "name").alias("term"),
        when(is_unmatched, col("entity_type"))
        .otherwise(SANCTIONED)
        .alias("entity_type"),
        when(is_unmatched, col("frequency")).otherwise(1).alias("frequency"),
        when(is_unmatched, "kept")
        .when(col("term").isNull(), "added")
        .otherwise("overwritten")
        .alias("outcome"),
    )


def summarize_by_type(terms: DataFrame) -> DataFrame:
    """Return the type code, term count, frequency statistics and most frequent term per entity type."""
    code = type_code(col("entity_type"))
    return terms.groupBy(
        "entity_type", code.alias("type_code"), type_name(code).alias("code_name")
    ).agg(
        count("*").alias("term_count"),
        F.sum("frequency").alias("total_frequency"),
        F.max("frequency").alias("max_frequency"),
        min_by("term", struct(-col("frequency").cast("long"), "term")).alias(
            "top_term"
        ),
    )


def count_term_usage(
    terms: DataFrame, complaints: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count the complaint narratives and payment descriptions that contain each term.

    ``can_match`` is false for terms with punctuation, irregular whitespace or too many words,
    because they can never match tokenised text.
    """
    texts = complaints.select(
        lit(True).alias("is_complaint"), "msg_id", col("complaint_text").alias("text")
    ).union(payments.select(lit(False), "msg_id", "description"))
    match_counts = (
        match_phrases(texts, "text", terms.select("term_key"))
        .groupBy("term_key")
        .agg(
            count_if("is_complaint").alias("complaints"),
            count_if(~col("is_complaint")).alias("payments"),
        )
    )
    tokens = words("term")
    can_match = (array_join(tokens, " ") == col("term_key")) & size(tokens).between(
        1, MAX_PHRASE_WORDS
    )
    return terms.join(match_counts, "term_key", "left").select(
        "term",
        "entity_type",
        type_description(col("entity_type")).alias("type_description"),
        can_match.alias("can_match"),
        zeroifnull("complaints").alias("complaint_count"),
        zeroifnull("payments").alias("payment_count"),
    )


def count_word_frequencies(texts: DataFrame, text_col: str) -> DataFrame:
    """Count each word's occurrences, adding the total word count and maximum frequency to every row."""
    counts = (
        texts.select(explode(words(text_col)).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("frequency"))
    )
    totals = counts.select(
        struct(
            F.sum("frequency").alias("total_words"),
            F.max("frequency").alias("max_frequency"),
        )
    )
    return counts.withColumn("totals", totals.scalar()).select(
        "term", "frequency", "totals.*"
    )


def complete_prefixes(
    lookups: DataFrame, terms: DataFrame, limit: int = MAX_COMPLETIONS
) -> DataFrame:
    """Return the most frequent terms that start with each non-empty ``prefix_text``, ignoring case."""
    requests = lookups.select("lookup_id", lower("prefix_text").alias("prefix"))
    candidates = _explode_prefixes(
        terms.select("term", "frequency"), lower("term"), shortest=1
    )
    return _lookup_top_matches(requests, candidates, ["prefix"], limit).select(
        "lookup_id", "rank_no", "term", "frequency"
    )


def complete_typed_prefixes(
    lookups: DataFrame, terms: DataFrame, limit: int = MAX_COMPLETIONS
) -> DataFrame:
    """Return the most frequent terms for each case-sensitive prefix and ``type_code`` (0 or null matches any type)."""
    any_type = lit(0)
    requests = lookups.select(
        "lookup_id",
        col("prefix_text").alias("prefix"),
        coalesce("type_code", any_type).alias("type_code"),
    )
    codes = array_distinct(array(any_type, type_code(col("entity_type"))))
    typed_terms = terms.select(
        "term", "entity_type", "frequency", explode(codes).alias("type_code")
    )
    candidates = _explode_prefixes(typed_terms, col("term"), shortest=0)
    top_matches = _lookup_top_matches(
        requests, candidates, ["prefix", "type_code"], limit
    )
    return top_matches.select(
        "lookup_id", "rank_no", "term", "entity_type", "frequency"
    )


def _explode_prefixes(terms: DataFrame, term_col: Column, shortest: int) -> DataFrame:
    with_lengths = terms.withColumn(
        "length", explode(sequence(lit(0), length(term_col)))
    )
    return (
        with_lengths.where(col("length") >= shortest)
        .withColumn("prefix", left(term_col, "length"))
        .drop("length")
    )


def _lookup_top_matches(
    requests: DataFrame, candidates: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    # Rank dictionary terms once per prefix before the join, so each request needs only a single lookup.
    top_matches = top_per_key(candidates, keys, [desc("frequency"), "term"], limit)
    return lookup_join(requests, materialize(top_matches), keys)
