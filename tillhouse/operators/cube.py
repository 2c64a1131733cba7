"""Cube aggregation with an exact distinct count, without shuffling the input per grouping set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import find_hot_keys, union_all
from tillhouse.session import compute_partition_count

GROUPING_LEVEL_COL = "grouping_level"


def cube_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    distinct_col: str,
    count_col: str,
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Sum ``sum_cols`` and count distinct ``distinct_col`` values for every subset of ``keys``.

    ``grouping_level`` is a bitmask of the rolled-up keys, with the first key as the highest bit.

    Spark's built-in cube would replicate each row for every grouping set and shuffle the copies to
    deduplicate them. But rolling up a key can only merge rows of one ``distinct_col`` value, such
    as one order, if the key varies within that order. So each order is first rolled up over just
    its varying keys, within a single task. The results are summed across orders, and the remaining
    keys are then rolled up with plain sums.

    Each task processes a bounded number of rows. If ``df`` is expensive to compute, pass
    ``skew_of`` to use in its place for the row count and hot key sampling.
    """
    key_bits = {key: 1 << (len(keys) - 1 - index) for index, key in enumerate(keys)}
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    count_expr = F.sum(count_col).alias(count_col)

    # The rollup replicates each row about once per key if half of the keys vary.
    sizing_df = (df if skew_of is None else skew_of).select(distinct_col)
    num_partitions = compute_partition_count(
        df.sparkSession, sizing_df.count() * len(keys)
    )

    # Pre-aggregate hot keys to one row per cube cell so they don't overload a task.
    df = df.select(distinct_col, *keys, *sum_cols)
    if hot_keys := find_hot_keys(sizing_df, distinct_col, num_partitions):
        is_hot_or_null = F.isnull(distinct_col) | F.col(distinct_col).isin(
            *(hot_keys.keys() - {None})
        )
        pre_aggregated = (
            df.filter(is_hot_or_null).groupBy(distinct_col, *keys).agg(*sum_exprs)
        )
        df = union_all([df.filter(~is_hot_or_null), pre_aggregated])

    # Nulls don't affect the distinct count, so salt them by cube cell, within which no key varies.
    null_salt = F.when(F.isnull(distinct_col), F.xxhash64(*keys, *map(F.isnull, keys)))
    partitioned = df.withColumn("_apart", F.hash(distinct_col, null_salt)).repartition(
        num_partitions, "_apart"
    )
    window = Window.partitionBy(distinct_col, "_apart")

    def has_multiple_values(key: str) -> Column:
        min_value = F.min(key).over(window)
        max_value = F.max(key).over(window)
        return (min_value != max_value) | (
            min_value.isNotNull() & F.max(F.isnull(key)).over(window)
        )

    varying_mask = sum(
        F.when(has_multiple_values(key), bit).otherwise(0)
        for key, bit in key_bits.items()
    )
    flagged = partitioned.withColumns(
        {"_varying": varying_mask, GROUPING_LEVEL_COL: F.lit(0)}
    )
    partial_cube = (
        _expand_grouping_sets(flagged, key_bits, F.col("_varying"))
        .groupBy(distinct_col, "_apart", "_varying", GROUPING_LEVEL_COL, *keys)
        .agg(*sum_exprs)
        .groupBy("_varying", GROUPING_LEVEL_COL, *keys)
        .agg(*sum_exprs, F.count(distinct_col).alias(count_col))
    )
    constant_mask = F.bitwise_not("_varying")
    return (
        _expand_grouping_sets(partial_cube, key_bits, constant_mask)
        .groupBy(GROUPING_LEVEL_COL, *keys)
        .agg(*sum_exprs, count_expr)
    )


def _expand_grouping_sets(
    df: DataFrame, key_bits: dict[str, int], rollup_mask: Column
) -> DataFrame:
    """Replicate each row for every subset of the keys in ``rollup_mask``, nulling those keys."""
    levels = range(1 << len(key_bits))
    submasks = F.lit(
        [[level for level in levels if level & mask == level] for mask in levels]
    )
    expanded = df.withColumn(
        "_out", F.explode(F.get(submasks, rollup_mask.bitwiseAND(levels[-1])))
    )
    null_mask = F.col("_out")
    masked_keys = {
        key: F.when(null_mask.bitwiseAND(bit) == 0, F.col(key))
        for key, bit in key_bits.items()
    }
    return expanded.withColumns(
        {**masked_keys, GROUPING_LEVEL_COL: F.col(GROUPING_LEVEL_COL) + F.col("_out")}
    ).drop("_out")
