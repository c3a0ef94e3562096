"""Extract amounts, durations and case numbers from complaint text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from watchglass.hooks.extractors import Extractor

CONTEXT_MARGIN = 50
# Maps each unit to its fact type and the multiplier that converts it to pounds or minutes.
UNITS = {
    "pound": ("AMOUNT", 1),
    "minute": ("DURATION", 1),
    "hour": ("DURATION", 60),
    "day": ("DURATION", 1440),
}

_FACT_PATTERN = re.compile(
    r"(?P<case>(?<!\w)(?ai:case\s++number\s++(?:is\s++)?))?"
    r"(?P<number>[0-9]++(?:[.,][0-9]++)*+)"
    rf"(?:(?ai:\s++(?P<unit>{'|'.join(UNITS)})s?)(?!\w))?"
)
_NUMBER_PATTERN = re.compile(r"(?<!\w)[0-9]++(?:[.,][0-9]++)*+(?!\w)")


def stated_facts(text: str | None) -> Iterator[tuple]:
    """Yield ``(start_pos, fact_type, fact_text, fact_value, context)`` for each numeric fact in ``text``.

    A fact is a standalone number, optionally separated by single dots or commas, that follows "case number" or
    "case number is", or precedes a unit. ``fact_value`` is None for case numbers and numbers with multiple dots.
    """
    for match in _FACT_PATTERN.finditer(text or ""):
        (start, end), number = match.span("number"), match["number"]
        if (match["case"] or match["unit"]) and _NUMBER_PATTERN.match(text, start):
            fact_type, multiplier = (
                ("CASE_NUMBER", None) if match["case"] else UNITS[match["unit"].lower()]
            )
            value = (
                float(number.replace(",", "")) * multiplier
                if multiplier and number.count(".") < 2
                else math.nan
            )
            context = text[max(start - CONTEXT_MARGIN, 0) : end + CONTEXT_MARGIN]
            yield start, fact_type, number, (
                value if math.isfinite(value) else None
            ), context


FACT_EXTRACTOR = Extractor(
    stated_facts,
    reads=["complaint_text"],
    columns="start_pos int, fact_type string, fact_text string, fact_value double, context string",
    only_if=rf"complaint_text RLIKE r'(?i)[0-9]\s++(?:{'|'.join(UNITS)})|case\s++number'",
)
