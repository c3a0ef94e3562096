"""Normalization of company and person names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lower, regexp_replace, upper

from watchglass.functions.text import null_to_empty, trim

# Legal form abbreviations and their expansions.
LEGAL_FORMS = {"LTD": "LIMITED", "CORP": "CORPORATION", "INC": "INCORPORATED"}
LIST_LEGAL_FORMS = {**LEGAL_FORMS, "PLC": "PUBLIC LIMITED COMPANY"}


def _normalize_case_and_spaces(name: Column | str) -> Column:
    return regexp_replace(upper(trim(null_to_empty(name))), r"\s+", " ")


def _expand_legal_forms(name: Column, legal_forms: Mapping[str, str]) -> Column:
    word_char = r"[\p{L}\p{N}_]"
    for abbreviation, expansion in legal_forms.items():
        name = regexp_replace(
            name,
            f"{abbreviation}(?<!{word_char}{abbreviation})(?!{word_char})",
            expansion,
        )
    return name


def normal_name(name: Column | str) -> Column:
    """Uppercase a name, collapse whitespace and expand legal forms. Null becomes an empty string."""
    return _expand_legal_forms(_normalize_case_and_spaces(name), LEGAL_FORMS)


def list_name_key(name: Column | str) -> Column:
    """Build the merge key for sanctions lists: a stricter normalization keeping only A-Z, digits and spaces."""
    return _expand_legal_forms(
        regexp_replace(_normalize_case_and_spaces(name), "[^A-Z0-9 ]+", ""),
        LIST_LEGAL_FORMS,
    )


def trim_and_lowercase_name(name: Column | str) -> Column:
    """Trim and lowercase a name without further normalization."""
    return lower(trim(name))


def names_and_aliases(name: str = "entity_name", aliases: str = "aliases") -> Column:
    """Return an array of an entity's name followed by its aliases."""
    return concat(array(name), coalesce(aliases, array()))
