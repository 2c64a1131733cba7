"""Row numbers, running sums and lag/lead values over windows too large for a single task.

A standard window sends each key, or the whole table, to one task. These helpers first split the
rows into range partitions of similar size, so a hot key can span as many partitions as it needs.
Partitions are processed independently and exchange only one summary row per boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import ScratchSpace

RANGE_COL = "_range"
POSITION_COL = "_position"


def partition_by_range(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Range partition and sort ``df``, adding each row's partition id and an increasing position.

    Spark picks range boundaries from a random sample, so the result is materialized to keep them
    stable for all downstream steps. Rows that tie on ``sort_cols`` share a partition, so the sort
    key should be nearly unique.
    """
    partitioned_df = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                RANGE_COL: F.spark_partition_id(),
                POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )
    return (scratch or ScratchSpace(df.sparkSession)).store(partitioned_df)


def number_rows(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    output_col: str,
    *,
    after: int = 0,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers from ``after + 1``, ordered by ``sort_cols``.

    Ties are broken by input position, so even a large group of duplicates can span partitions.
    ``df`` must therefore be read from files with no intervening shuffle. Otherwise a retried task
    may see the rows in a different order.
    """
    indexed_df = df.withColumn(POSITION_COL, F.monotonically_increasing_id())
    partitioned_df = partition_by_range(indexed_df, [*sort_cols, POSITION_COL], scratch)
    offsets = {0: 0}
    partition_stats_df = partitioned_df.groupBy(RANGE_COL).agg(
        F.min(POSITION_COL), F.count("*")
    )
    for partition_id, min_position, row_count in sorted(partition_stats_df.collect()):
        offsets[partition_id] = after + 1 - min_position
        after += row_count
    # One offset per shuffle partition regardless of table size, constant-folded into an array.
    offsets_csv = ",".join(
        str(offsets.get(partition_id, 0)) for partition_id in range(max(offsets) + 1)
    )
    offset = F.get(F.split(F.lit(offsets_csv), ",").cast("array<bigint>"), RANGE_COL)
    return partitioned_df.select(
        (F.col(POSITION_COL) + offset).alias(output_col), *df.columns
    )


def with_window_columns(
    partitioned_df: DataFrame,
    key: str,
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns per ``key`` to ``partition_by_range`` output sorted by that key first.

    Each keyword argument maps new column names to expressions. ``sums`` gives the running sum
    through the current row, ``previous`` the last non-null value before it, and ``following`` the
    next row's value, which must not be null. Rows may have been filtered since partitioning.
    """
    local_window = Window.partitionBy(key, RANGE_COL).orderBy(POSITION_COL)
    summary_window = Window.partitionBy(key).orderBy(RANGE_COL)
    preceding_frame = (Window.unboundedPreceding, -1)
    summary_exprs = {}
    carry_exprs = {}
    output_exprs = {}

    for name, expr in (sums or {}).items():
        carry_col = f"_carry_{name}"
        summary_exprs[carry_col] = F.sum(expr)
        carry_exprs[carry_col] = F.sum(carry_col).over(
            summary_window.rowsBetween(*preceding_frame)
        )
        running_sum = F.sum(expr).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        output_exprs[name] = running_sum + F.coalesce(carry_col, F.lit(0))
    for name, expr in (previous or {}).items():
        carry_col = f"_carry_{name}"
        summary_exprs[carry_col] = F.max_by(
            expr, F.when(expr.isNotNull(), F.col(POSITION_COL))
        )
        carry_exprs[carry_col] = F.last(carry_col, ignorenulls=True).over(
            summary_window.rowsBetween(*preceding_frame)
        )
        last_non_null = F.last(expr, ignorenulls=True).over(
            local_window.rowsBetween(*preceding_frame)
        )
        output_exprs[name] = F.coalesce(last_non_null, carry_col)
    for name, expr in (following or {}).items():
        carry_col = f"_carry_{name}"
        summary_exprs[carry_col] = F.min_by(expr, POSITION_COL)
        carry_exprs[carry_col] = F.lead(carry_col).over(summary_window)
        output_exprs[name] = F.coalesce(F.lead(expr).over(local_window), carry_col)

    spans_partitions = F.count("*").over(Window.partitionBy(key)) > 1
    carry_df = (
        partitioned_df.groupBy(key, RANGE_COL)
        .agg(*[expr.alias(name) for name, expr in summary_exprs.items()])
        .withColumns({**carry_exprs, "_is_cut": spans_partitions})
        .filter("_is_cut")
        .select(
            F.col(key).alias("_cut_key"),
            F.col(RANGE_COL).alias("_cut_range"),
            *carry_exprs,
        )
    )
    # Only a partition's first and last keys can cross a boundary, so the broadcast has at most two
    # rows per shuffle partition.
    join_condition = F.col(key).eqNullSafe(F.col("_cut_key")) & (
        F.col(RANGE_COL) == F.col("_cut_range")
    )
    joined_df = partitioned_df.join(F.broadcast(carry_df), join_condition, "left")
    return joined_df.withColumns(output_exprs).drop(*carry_df.columns)


def value_counts(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the ``count`` per key and value, range partitioned for ``compute_exact_quantiles``."""
    return partition_by_range(df.groupBy(key, value_col).count(), [key, value_col])


def compute_exact_quantiles(
    counts_df: DataFrame,
    key: str,
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per key from the output of ``value_counts``.

    Returns each key's row count ``n`` and one column per entry in ``probabilities``. Uses the
    nearest-rank method without interpolation: the value at position ``ceil(probability * n)`` in
    ascending order.
    """
    totals_df = counts_df.groupBy(key).agg(F.sum("count").alias("n"))
    cumulative_df = with_window_columns(
        counts_df, key, sums={"_through": F.col("count")}
    )

    def build_quantile_expr(probability: Fraction) -> Column:
        rank_reached = (
            F.col("_through") * probability.denominator
            >= F.col("n") * probability.numerator
        )
        return F.min(F.when(rank_reached, F.col(value_col)))

    quantile_exprs = [
        build_quantile_expr(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        lookup(cumulative_df, totals_df, key, skew_of=counts_df)
        .groupBy(key, "n")
        .agg(*quantile_exprs)
    )
