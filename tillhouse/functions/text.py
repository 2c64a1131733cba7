"""String expressions for enforcing warehouse length limits and matching names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MAX_TEXT_LENGTHS


def cut_to_fit(column: str) -> Column:
    """Truncate the column to its maximum length in the warehouse, if one is defined."""
    if column not in MAX_TEXT_LENGTHS:
        return F.col(column)
    return F.substring(column, 1, MAX_TEXT_LENGTHS[column]).alias(column)


def name_matches(name: Column, target: str, match_mode: str = "exact") -> Column:
    """Return whether a name matches ``target``. Whitespace is always significant.

    ``match_mode`` is ``exact``, ``ignore_case`` (ASCII letters only) or
    ``ignore_case_and_accents`` (like the default collations of many relational databases).
    """
    if match_mode == "exact":
        return name == target
    if match_mode == "ignore_case":
        return _ascii_lower(name) == _ascii_lower(F.lit(target))
    if match_mode == "ignore_case_and_accents":
        return F.collate(name, "UNICODE_CI_AI") == target
    raise ValueError(f"Unknown way of matching names: {match_mode!r}")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
