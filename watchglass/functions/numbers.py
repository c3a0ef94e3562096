"""Conversions between numbers and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal such as 7, -0.5 or 1e-4 as a double, or return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def plain_number(number: Column) -> Column:
    """Format a double as the shortest string with a fractional part and no exponent: 12.0, 12.75, 25000000.0."""
    text = number.cast("string")
    fixed_point_text = call_function("format_number", number, lit("0.0" + "#" * 40))
    return when(text.contains("E"), fixed_point_text).otherwise(text)
