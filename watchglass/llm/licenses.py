"""Rule-based license detection using only built-in Spark SQL functions.

Each text is tokenized, and only rules whose keyword appears in it are evaluated, so hundreds of rules
add almost no cost for the many texts that mention no license. A detection is suppressed if it is contained
in another of equal or higher priority, so "GNU Lesser General Public License" does not also count as GPL.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    desc,
    flatten,
    from_json,
    inline_outer,
    lit,
    lower,
    map_keys,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from watchglass.llm.license_rules import CONFIDENCE, RULES, LicenseRule

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII character whose lowercase form is a single ASCII letter.
_KELVIN_SIGN = "\u212a"
_RULE_TYPE = (
    "struct<rank: int, label: string, pattern: string, priority: int, is_base: boolean>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``(doc_id, n_words, detections)`` for each document, with detections sorted by position.

    Each detection contains zero-based ``first_word`` and ``last_word`` indices, its rule's ``rank``,
    ``label``, ``priority`` and ``is_base``, and an ``is_suppressed`` flag. When span and priority are
    equal, the earlier rule takes precedence. Words are split on non-alphanumeric ASCII characters, and
    matching is case-insensitive for A-Z only. Texts are never truncated; null and empty texts have no
    words. Rows are deduplicated by doc_id and text, even when doc_id is null. Other columns are
    ignored, and empty input returns no rows.
    """
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            rule._asdict() | {"rank": rank, "pattern": f" (?:{rule.pattern})(?= )"}
        )
    rule_map = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )

    lowercase_text = lower(
        replace(coalesce("text", lit("")), lit(_KELVIN_SIGN), lit("\ufffd"))
    )
    # Padding adds an empty token at each end, so every word is surrounded by spaces after array_join.
    words = split(concat(lit(" "), lowercase_text, lit(" ")), SEPARATORS)
    tokenized = docs.select(
        "doc_id", xxhash64("text").alias("content"), words.alias("words")
    )
    with_keywords = tokenized.withColumn(
        "keywords", array_intersect("words", map_keys(rule_map))
    )
    normalized = with_keywords.withColumn(
        "spaced", when(size("keywords") > 0, array_join("words", " "))
    )

    # Each rule splits the text into alternating unmatched and matched segments.
    candidate_rules = flatten(transform("keywords", lambda keyword: rule_map[keyword]))
    evaluated_rules = transform(
        candidate_rules,
        lambda rule: rule.withField("stretches", _find_match_spans(rule)).dropFields(
            "pattern"
        ),
    )
    matched_rules = F.filter(evaluated_rules, lambda rule: size(rule["stretches"]) > 1)
    doc_columns = ["doc_id", "content", "n_words"]
    with_word_count = normalized.withColumn("n_words", (size("words") - 2).cast("long"))
    rule_matches = with_word_count.select(*doc_columns, inline_outer(matched_rules))
    # The document text is never shuffled, and all downstream steps reuse this partitioning.
    partitioned = rule_matches.distinct().repartition("doc_id", "content")
    segments = partitioned.select(
        "*", posexplode_outer("stretches").alias("place", "length")
    )

    cumulative_words = F.sum("length").over(
        Window.partitionBy("doc_id", "content", "rank").orderBy("place")
    )
    spans = segments.drop("stretches").withColumns(
        {
            "first_word": cumulative_words - col("length"),
            "last_word": cumulative_words - 1,
        }
    )
    match_spans = spans.where("place IS NULL OR place % 2 = 1").withColumn(
        "is_suppressed", _is_contained(rules)
    )
    detection = struct(
        "first_word",
        "last_word",
        "rank",
        "label",
        "priority",
        "is_base",
        "is_suppressed",
    )
    detections = sort_array(
        collect_list(when(col("rank").isNotNull(), detection))
    ).alias("detections")
    return match_spans.groupBy(*doc_columns).agg(detections).drop("content")


def filter_effective_detections(detections: Column) -> Column:
    """Keep labeled detections that are unsuppressed or come from a base rule."""
    return F.filter(
        detections,
        lambda d: d["label"].isNotNull() & (d["is_base"] | ~d["is_suppressed"]),
    )


def confidence(detections: Column) -> Column:
    """Return the confidence score (0 to 1) of the highest-priority detection, or 0 if there are none."""
    confidence_by_priority = create_map(
        *(lit(value) for pair in CONFIDENCE.items() for value in pair)
    )
    return coalesce(confidence_by_priority[array_max(detections["priority"])], lit(0.0))


def _find_match_spans(rule: Column) -> Column:
    """Count the words in each unmatched or matched segment. ``|`` is a safe delimiter because tokenization removes it."""
    segments = split(
        rtrim(regexp_replace("spaced", rule["pattern"], lit("|$0|"))), r"\|"
    )
    return transform(
        segments,
        lambda segment: octet_length(segment)
        - octet_length(replace(segment, lit(" "))),
    )


def _is_contained(rules: Sequence[LicenseRule]) -> Column:
    """Check whether a detection is contained in another of equal or higher priority.

    Enclosing spans sort first, so one running maximum of ``last_word`` per priority is sufficient.
    """
    span_window = Window.partitionBy("doc_id", "content").orderBy(
        "first_word", desc("last_word"), desc("priority"), "rank"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    priority = col("priority")
    max_span_ends = [
        when(
            priority == level,
            F.max(when(priority >= level, col("last_word"))).over(preceding_window),
        )
        for level in sorted({rule.priority for rule in rules})
    ]
    return coalesce(*max_span_ends, lit(-1)) >= col("last_word")
