"""Typed access to untrusted JSON.

Fields are parsed as variants, which preserve each value's JSON type (string, number and so on).
Each ``as_*`` function returns null on a type mismatch and never raises.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    parse_json,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from watchglass.functions.arrays import evaluate_once
from watchglass.functions.numbers import parse_decimal, parse_integer

# Internal field names are randomized so that a payload cannot spoof them.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = f"damage_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_object(text: Column | str, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct, or return null unless ``text`` is exactly one JSON object.

    A value that cannot be represented as a variant, such as an object with duplicate keys, is parsed
    as an empty object without affecting the other fields.
    """
    field_names = list(field_names)

    def parse_field(name: str) -> Column:
        parsed = from_json(
            text,
            f"`{name}` variant, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        )
        return evaluate_once(
            parsed,
            lambda p: when(p[_CORRUPT_RECORD_COLUMN].isNull(), p[name]).otherwise(
                parse_json(lit("{}"))
            ),
        )

    per_field_fallback = when(
        _parse_single_object(text, []).isNotNull(),
        struct(*(parse_field(name).alias(name) for name in field_names)),
    )
    return coalesce(
        evaluate_once(
            _parse_single_object(text, field_names),
            lambda record: record.dropFields(_SENTINEL),
        ),
        per_field_fallback,
    )


def _parse_single_object(text: Column | str, field_names: list[str]) -> Column:
    """Parse a JSON object, rejecting trailing content that ``from_json`` would otherwise ignore.

    The text is wrapped in an array and followed by a sentinel, which is parsed as the second element
    only if the text is exactly one complete value.
    """
    fields_ddl = ", ".join(
        [*(f"`{name}`: variant" for name in field_names), f"{_SENTINEL}: boolean"]
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields_ddl}>>, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(p: Column) -> Column:
        is_valid = p[_CORRUPT_RECORD_COLUMN].isNull() & get(p[_SENTINEL], 1)[_SENTINEL]
        return when(is_valid, get(p[_SENTINEL], 0))

    return evaluate_once(parsed, unwrap_if_valid)


def is_present(value: Column) -> Column:
    """Return whether a field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def _variant_type(value: Column) -> Column:
    return schema_of_variant(value)


def as_string(value: Column) -> Column:
    return when(_variant_type(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    return when(_variant_type(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column, *, allow_quoted: bool = True) -> Column:
    allowed_types = ["BIGINT", "STRING"] if allow_quoted else ["BIGINT"]
    return when(
        _variant_type(value).isin(allowed_types),
        parse_integer(value.try_cast("string")),
    )


def as_number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a finite double."""
    return parse_decimal(value.try_cast("string"))


def as_type(value: Column, type_name: str) -> Column:
    """Convert a variant to the given Spark type."""
    if type_name in ("bigint", "int"):
        return as_integer(value).try_cast(type_name)
    converters = {"string": as_string, "boolean": as_boolean, "double": as_number}
    return (
        converters[type_name](value)
        if type_name in converters
        else try_variant_get(value, "$", type_name)
    )


def as_text_records(value: Column) -> Column:
    """Convert a JSON array to an array of string maps. Non-object elements become null."""
    elements = try_variant_get(value, "$", "array<variant>")
    return transform(
        elements, lambda element: try_variant_get(element, "$", "map<string, string>")
    )
