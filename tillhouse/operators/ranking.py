"""Top-k and first/last row selection, per key or globally, without shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the library's standard sort order: ascending, nulls last, strings by code point."""
    return [F.asc_nulls_last(column) for column in columns]


def build_sort_key(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a struct that compares in the standard sort order."""
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"_no_{column}"), F.col(column)]
    return F.struct(*fields)


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on the remaining columns.

    This uses an aggregation, so each task shuffles only one row per key regardless of input size.
    """
    return _select_row_per_key(df, key, order_by, F.min)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order_by``, breaking ties on the remaining columns."""
    return _select_row_per_key(df, key, order_by, F.max)


def _select_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_func
) -> DataFrame:
    tiebreakers = [
        column for column in df.columns if column != key and column not in order_by
    ]
    selected_df = df.groupBy(key).agg(
        agg_func(build_sort_key([*order_by, *tiebreakers])).alias("_row")
    )
    return selected_df.select(key, "_row.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked from 1. The limit precedes the window."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
