"""Text expressions. Whitespace means ASCII whitespace, and offsets are zero-based code point indices."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    greatest,
    instr,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from watchglass.functions.arrays import map_from_entries_keep_last

WHITESPACE = " \t\n\x0b\f\r"


def trim(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip_punctuation(text: Column | str) -> Column:
    """Remove ASCII punctuation, except apostrophes."""
    return regexp_replace(text, r"[\p{Punct}&&[^']]+", "")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, in order, after stripping punctuation."""
    return regexp_extract_all(strip_punctuation(lower(text)), lit(r"\S+"), 0)


def any_non_empty(*columns: str) -> Column:
    """Return whether any of the columns is neither null nor empty."""
    return reduce(or_, (null_to_empty(column) != "" for column in columns))


def excerpt(text: Column, start: Column, end: Column, margin: int) -> Column:
    """Return the substring ``[start, end)``, extended by up to ``margin`` characters on each side."""
    length = F.length(text)
    clamped_start = least(greatest(start.cast("long") - margin, lit(0)), length)
    clamped_end = least(greatest(end.cast("long") + margin, clamped_start), length)
    return substring(
        text, (clamped_start + 1).cast("int"), (clamped_end - clamped_start).cast("int")
    )


def truncate_context(context: Column, position: Column, width: int = 100) -> Column:
    """Truncate ``context`` to a snippet around ``position`` if it exceeds ``width`` characters."""
    snippet = concat(
        lit("..."), excerpt(context, position, position, width // 2), lit("...")
    )
    return when(F.length(context) > width, snippet).otherwise(null_to_empty(context))


def key_values(text: Column | str, separator: str = "&") -> Column:
    """Parse ``a=1&b=2`` into a map. Entries without ``=`` are dropped; duplicate keys keep the last value."""
    entries = F.filter(
        split(text, rf"\Q{separator}\E"), lambda entry: entry.contains("=")
    )
    return map_from_entries_keep_last(
        transform(
            entries,
            lambda entry: struct(
                substring_index(entry, "=", 1).alias("key"),
                substr(entry, instr(entry, "=") + 1).alias("value"),
            ),
        )
    )
