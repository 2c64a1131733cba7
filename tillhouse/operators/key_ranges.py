"""Summarize a batch's keys as a few min/max ranges for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorted, disjoint (min, max) key pairs with inclusive bounds.
Ranges = Sequence[tuple[int, int]]

_MAX_RANGES = 16
_BINS_PER_DOUBLING = 4


def rough_median(key: Column | str) -> Column:
    """Return the approximate median aggregate that ``compute_key_ranges`` uses for binning."""
    return F.percentile_approx(key, 0.5, 10)


def compute_key_ranges(
    df: DataFrame, *keys: str, medians: Sequence[int | None] | None = None
) -> dict[str, Ranges]:
    """Return ranges covering all non-null values of each integer column in ``keys``.

    Values are grouped into at most 513 logarithmic bins by distance from the median. Outliers such
    as late-arriving or mistyped keys thus get their own ranges instead of widening the main one.
    Pass each key's precomputed ``rough_median`` as ``medians`` to save a pass over the data.
    """
    if medians is None:
        medians = df.agg(*map(rough_median, keys)).first()
    bin_structs = []
    for key, median in zip(keys, medians):
        distance = F.col(key).cast("double") - float(median or 0)
        bin_index = F.signum(distance) * F.ceil(
            _BINS_PER_DOUBLING * F.log2(1 + F.abs(distance))
        )
        value = F.col(key).cast("long").alias("value")
        bin_structs.append(
            F.struct(F.lit(key).alias("key"), bin_index.alias("bin"), value)
        )
    binned_df = df.select(F.inline(F.array(*bin_structs))).filter(
        F.col("value").isNotNull()
    )
    bin_bounds = (
        binned_df.groupBy("key", "bin").agg(F.min("value"), F.max("value")).collect()
    )
    return {
        key: coarsen_ranges([row[2:] for row in bin_bounds if row.key == key])
        for key in keys
    }


def coarsen_ranges(ranges: Ranges, max_ranges: int = _MAX_RANGES) -> Ranges:
    """Merge adjacent ``ranges``, smallest gap first, until at most ``max_ranges`` remain."""
    ranges = sorted(ranges)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = (
        [0, *sorted(indices_by_gap[: max_ranges - 1]), len(ranges)] if ranges else []
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def ranges_overlap(left: Ranges, right: Ranges) -> bool:
    """Return whether any range in ``left`` overlaps a range in ``right``."""
    return any(
        low <= end and start <= high for low, high in left for start, end in right
    )


def build_range_predicate(
    ranges: Ranges, start_col: str, end_col: str | None = None
) -> Column:
    """Build a predicate that matches rows whose ``start_col`` is in one of the ``ranges``.

    If ``end_col`` is given, match rows whose ``[start_col, end_col]`` interval overlaps a range.
    """
    return F.expr(build_range_predicate_sql(ranges, start_col, end_col))


def build_range_predicate_sql(
    ranges: Ranges, start_col: str, end_col: str | None = None
) -> str:
    """Return the ``build_range_predicate`` condition as portable SQL for Spark or any database."""
    conditions = [
        f"{end_col or start_col} >= {low} AND {start_col} <= {high}"
        for low, high in ranges
    ]
    return f"({' OR '.join(conditions) or '1 = 0'})"
