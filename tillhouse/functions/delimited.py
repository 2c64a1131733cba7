"""Strict parsing of single-line CSV records.

Spark's CSV reader repairs stray quotes and accepts padded numbers. Ingestion must report these
lines as malformed instead, so fields are parsed with regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for quoted or unquoted fields. They never backtrack, so input of any length is safe.
TEXT_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
INTEGER_FIELD = r'(?:[+-]?[0-9]++|"(?:[+-]?[0-9]++)?")?+'


def split_record(line: Column, field_patterns: Sequence[str]) -> Column:
    """Split a line into fields, keeping quotes. Return null unless all ``field_patterns`` match."""
    is_valid = line.rlike(rf"\A{','.join(field_patterns)}\z")
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({TEXT_FIELD}),"), 1
    )
    return F.when(
        is_valid, F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )
