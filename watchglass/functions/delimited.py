"""Parsing of CSV lines whose schema is only known from each file's header.

In these exports every double quote toggles quoting and is dropped, even if it appears mid-field or
is never closed. Spark's CSV reader uses different quoting rules and requires a single schema for
all files, so lines are split with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    concat,
    get,
    least,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from watchglass.functions.arrays import map_from_entries_keep_last
from watchglass.functions.text import trim

_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?)*+)'


def comma_fields(line: Column | str, *, trimmed: bool = True) -> Column:
    def clean_field(field: Column) -> Column:
        unquoted = replace(field, lit('"'))
        return trim(unquoted) if trimmed else unquoted

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1),
        clean_field,
    )


def get_field_by_name(name: str, shift: int = 0) -> Column:
    """Return the ``fields`` element ``shift`` positions after the first ``name`` in ``header``, or null."""
    position = array_position("header", name).cast("int")
    return when(position > 0, get("fields", position - 1 + shift))


def fields_by_name() -> Column:
    """Zip ``header`` and ``fields`` into a map, truncating to the shorter. Duplicate names keep the last value."""
    pairs = arrays_zip(col("header").alias("key"), col("fields").alias("value"))
    return map_from_entries_keep_last(
        F.slice(pairs, 1, least(size("header"), size("fields")))
    )
