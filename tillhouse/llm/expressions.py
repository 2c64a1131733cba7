"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Split text into words on whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions in lambdas, so it would recompute it per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def fold(doc_id: Column, n_folds: int = 5) -> Column:
    """Assign a document to one of ``n_folds`` folds by the CRC32 of its id, or null if no id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds
