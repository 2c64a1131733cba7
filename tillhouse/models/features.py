"""Feature vectors for Spark ML estimators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed random seed for reproducible training.
SEED = 7


def feature_vector(columns: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into the ``features`` vector column."""
    return array_to_vector(F.array(*[col.cast("double") for col in columns])).alias(
        "features"
    )
