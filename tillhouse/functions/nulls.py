"""Null-check predicates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))
