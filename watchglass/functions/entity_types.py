"""The standard entity types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    greatest,
    lit,
    upper,
    when,
)

GENERIC = "GENERIC"
SANCTIONED = "SANCTIONED_ENTITY"

# Entity types and their report descriptions, ordered by type code (0 to 12).
ENTITY_TYPES = {
    "GENERIC": "Any entity",
    "FINANCIAL_INSTITUTION": "Financial institution",
    "CORPORATE_ENTITY": "Company",
    "GOVERNMENT_BODY": "Government body",
    "INDIVIDUAL": "Individual",
    "PEP": "Politically exposed person",
    "CURRENCY": "Currency",
    "VESSEL": "Vessel",
    "AIRCRAFT": "Aircraft",
    "SANCTIONED_ENTITY": "Sanctioned entity",
    "HIGH_RISK_JURISDICTION": "High-risk jurisdiction",
    "REGULATORY_TERM": "Regulatory term",
    "RISK_INDICATOR": "Risk indicator",
}

# Keywords that sanctions lists use for each type. The first matching type takes precedence.
ENTITY_TYPE_KEYWORDS = {
    "INDIVIDUAL": ("INDIVIDUAL", "PERSON"),
    "FINANCIAL_INSTITUTION": ("BANK", "FINANCIAL"),
    "CORPORATE_ENTITY": ("COMPANY", "CORPORATION"),
    "GOVERNMENT_BODY": ("GOVERNMENT", "MINISTRY"),
    "VESSEL": ("VESSEL", "SHIP"),
    "AIRCRAFT": ("AIRCRAFT",),
    "PEP": ("PEP", "POLITICAL"),
}


def type_code(name: Column) -> Column:
    """Return the code for an entity type, or 0 for a non-standard type."""
    position = array_position(lit(list(ENTITY_TYPES)), name)
    return greatest(position - 1, lit(0)).cast("int")


def type_name(code: Column) -> Column:
    return coalesce(get(lit(list(ENTITY_TYPES)), code), lit("UNKNOWN"))


def type_description(name: Column) -> Column:
    """Return the description of an entity type, falling back to ``name`` for a non-standard type."""
    return coalesce(
        *(
            when(name == entity_type, description)
            for entity_type, description in ENTITY_TYPES.items()
        ),
        name,
    )


def type_from_wording(wording: Column) -> Column:
    """Infer the entity type from a list's free text: GENERIC if null, SANCTIONED if no keyword matches."""
    upper_text = upper(wording)
    matches = (
        when(upper_text.rlike("|".join(keywords)), name)
        for name, keywords in ENTITY_TYPE_KEYWORDS.items()
    )
    return when(wording.isNull(), GENERIC).otherwise(
        coalesce(*matches, lit(SANCTIONED))
    )
