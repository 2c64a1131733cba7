"""Hybrid broadcast/shuffle joins to several tables that are too large to broadcast in full.

Most sales reference a minority of products and customers. As many of these hot members as fit are
broadcast, so only rows that reference other members need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    find_hot_keys_by_column,
    lookup,
    union_all,
)
from tillhouse.schemas import INT
from tillhouse.session import compute_partition_count
from tillhouse.sources.scratch import materialize

# Each split table doubles the number of input scans, so only the largest tables are split, and only
# if at least this fraction of the rows avoids the shuffle.
_MAX_SPLIT_TABLES = 2
_MIN_BROADCAST_HIT_RATE = 0.1

# To detect hot members, sample this many rows for each member that fits in a broadcast.
_SAMPLED_ROWS_PER_MEMBER = 20


def join_large_tables(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to each table in ``tables``, a mapping of join key to table.

    ``df`` is scanned several times, so it should be read directly from files. Each row is shuffled
    at most once per table, into partitions small enough to sort in memory.
    """
    if not tables:
        return df
    row_count = df.count()
    partitions = compute_partition_count(df.sparkSession, row_count)
    key_only_cols = [
        key
        for key, table in tables.items()
        if how == "inner" and table.columns == [key]
    ]
    join_keys = [key for key in tables if key not in key_only_cols]
    join_keys.sort(key=lambda key: estimate_size_bytes(tables[key]))
    hot_keys = find_hot_keys_by_column(df.select(*join_keys), join_keys, partitions)
    capacities = {
        key: _estimate_broadcast_capacity(tables[key])
        for key in join_keys[-_MAX_SPLIT_TABLES:]
    }
    sample_df, sample_size = _build_shared_sample(df, row_count, capacities)
    broadcast_tables = {
        key: F.broadcast(hot_members_df)
        for key, capacity in capacities.items()
        if (
            hot_members_df := _find_hot_members(
                tables[key], key, capacity, sample_df, sample_size
            )
        )
        is not None
    }
    for key in key_only_cols:
        df = _join_key_only_table(df, tables[key], partitions)

    def build_join_branch(join_types: Mapping[str, str]) -> DataFrame:
        branch_df = df
        broadcast_keys = [
            key for key, join_type in join_types.items() if join_type == "left_semi"
        ]
        for key, join_type in join_types.items():
            branch_df = branch_df.join(broadcast_tables[key], key, join_type)
        for key in join_keys:
            if key not in broadcast_keys:
                branch_df = lookup(
                    branch_df,
                    tables[key],
                    key,
                    how,
                    hot=hot_keys[key],
                    partitions=partitions,
                )
        for key in broadcast_keys:
            branch_df = branch_df.join(broadcast_tables[key], key)
        return branch_df

    combinations = product(["left_semi", "left_anti"], repeat=len(broadcast_tables))
    return union_all(
        build_join_branch(dict(zip(broadcast_tables, join_types)))
        for join_types in combinations
    )


def _estimate_broadcast_capacity(table: DataFrame) -> int:
    """Estimate how many rows of ``table`` fit in a broadcast.

    Targets half the threshold, since a sparse subset doesn't compress as well as the full table.
    """
    fraction = (
        get_broadcast_threshold(table.sparkSession)
        / 2
        / max(estimate_size_bytes(table), 1)
    )
    return int(fraction * table.count()) if fraction > 0 else 0


def _build_shared_sample(
    df: DataFrame, row_count: int, capacities: Mapping[str, int]
) -> tuple[DataFrame, int]:
    """Return a sample for detecting the hot members of all tables, and its approximate row count.

    Returns all of ``df`` unless materializing a sample reads less than one full scan per table.
    """
    sample_size = max(capacities.values(), default=0) * _SAMPLED_ROWS_PER_MEMBER
    if (
        not sample_size
        or row_count + len(capacities) * sample_size >= len(capacities) * row_count
    ):
        return df, row_count
    return (
        materialize(df.select(*capacities).sample(sample_size / row_count, seed=0)),
        sample_size,
    )


def _find_hot_members(
    table: DataFrame, key: str, capacity: int, df: DataFrame, row_count: int
) -> DataFrame | None:
    """Return up to ``capacity`` members most referenced by ``df``, if they are worth broadcasting.

    Sampling affects only the join strategy, never the join result.
    """
    if not capacity or not row_count:
        return None
    sample_df = df.select(key).sample(
        min(capacity * _SAMPLED_ROWS_PER_MEMBER / row_count, 1.0), seed=0
    )
    key_counts_df = materialize(sample_df.groupBy(key).count())
    count_col = F.col("count")
    # Safe to collect: a sample of n rows has fewer than sqrt(2n) distinct counts.
    histogram = sorted(
        key_counts_df.groupBy(count_col).agg(F.count("*")).collect(), reverse=True
    )
    cumulative_keys = accumulate(num_keys for _, num_keys in histogram)
    cutoff = next(
        (
            freq
            for (freq, _), total in zip(histogram, cumulative_keys)
            if total > capacity
        ),
        0,
    )
    sampled_rows = sum(freq * num_keys for freq, num_keys in histogram)
    covered_rows = sum(freq * num_keys for freq, num_keys in histogram if freq > cutoff)
    if covered_rows / max(sampled_rows, 1) < _MIN_BROADCAST_HIT_RATE:
        return None
    filtered_df = table.join(key_counts_df.filter(count_col > cutoff), key, "left_semi")
    hot_members_df = materialize(filtered_df.hint("rebalance"))
    return hot_members_df if fits_broadcast(hot_members_df) else None


def _join_key_only_table(
    df: DataFrame, keys_df: DataFrame, partitions: int
) -> DataFrame:
    """Inner join ``df`` to a table that has only the join key column.

    This join leaves nearly all rows unchanged, so only the keys are shuffled, to find those that
    are missing or duplicated in the table. If that set can be broadcast, ``df`` is not shuffled.
    """
    (key,) = keys_df.columns
    df = df.filter(F.isnotnull(key))
    match_count = F.col("_matches")
    all_keys_df = union_all(
        [df.select(key), keys_df.withColumn("_listed", F.lit(True))]
    )
    match_counts_df = all_keys_df.groupBy(key).agg(
        F.count("_listed").cast(INT).alias("_matches")
    )
    exceptions_df = materialize(
        match_counts_df.filter(match_count != 1).hint("rebalance")
    )
    joined_df = lookup(df, exceptions_df, key, "left", partitions=partitions)
    exploded_matches = F.explode(
        F.array_repeat(F.lit(0), F.coalesce(match_count, F.lit(1)))
    )
    return joined_df.withColumn("_matches", exploded_matches).drop("_matches")
