"""Many-to-one joins that handle data skew by broadcasting or salting.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes the most common joins here: joins to a table just aggregated by the join key, and joins
from a stateful stream. These helpers cover both cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType

from tillhouse.schemas import INT, build_schema
from tillhouse.session import get_shuffle_partitions, create_small_dataframe

SALT_COL = "_salt"

# Salts are hash partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 4

# Up to this many hot keys are inlined in the plan as literals. Larger sets are broadcast as a
# table. Its row count is bounded by the total salt count, since each hot key holds more than one
# salt's share of the rows.
_MAX_LITERAL_KEYS = 64

# Target sample size per key column, and minimum sampling fraction, for hot key detection.
_TARGET_SAMPLE_BYTES = 1_000_000
_MIN_SAMPLE_FRACTION = 0.001

# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLE_OCCURRENCES = 10


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a Spark job."""
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Tell whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate starts from the sizes of the files and takes no credit for filters or aggregations.
    It is blind only to the rows that ``explode`` adds, so such a table never passes.
    """
    within_threshold = estimate_size_bytes(table) <= get_broadcast_threshold(
        table.sparkSession
    )
    return within_threshold and "Generate " not in _get_optimized_plan(table).toString()


def find_hot_keys(
    rows: DataFrame, key: str, partitions: int | None = None
) -> dict[Any, int]:
    """Map each skewed value of ``key``, including null, to its salt count.

    Frequencies are estimated from a sample, which affects partitioning but never the join result.
    ``partitions`` overrides the session's shuffle partition count if it is higher.
    """
    return find_hot_keys_by_column(rows, [key], partitions)[key]


def find_hot_keys_by_column(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> dict[str, dict[Any, int]]:
    """Like ``find_hot_keys``, but for several columns in a single pass over ``rows``."""
    hot_keys = {key: {} for key in keys}
    if not keys:
        return hot_keys
    sample_fraction = (
        len(keys) * _TARGET_SAMPLE_BYTES / max(estimate_size_bytes(rows), 1)
    )
    grouping_col = F.coalesce(
        *[F.when(F.grouping(key) == 0, F.lit(key)) for key in keys]
    )
    counts_df = (
        rows.select(*keys)
        .sample(min(max(sample_fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0)
        .groupingSets([[], *([key] for key in keys)], *keys)
        .agg(F.count("*").alias("_rows"), grouping_col.alias("_column"))
    )
    total_salts = SALTS_PER_PARTITION * max(
        partitions or 0, get_shuffle_partitions(rows.sparkSession)
    )
    total_first_df = counts_df.orderBy(F.isnotnull("_column"), F.desc("_rows"))
    top_counts = total_first_df.limit(len(keys) * total_salts + 1).collect()
    for row in top_counts[1:]:
        key, salt_count = row["_column"], math.ceil(
            total_salts * row["_rows"] / top_counts[0]["_rows"]
        )
        if salt_count > 1 and row["_rows"] >= _MIN_SAMPLE_OCCURRENCES:
            hot_keys[key][row[key]] = salt_count
    return hot_keys


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
    hot: Mapping[Any, int] | None = None,
    match_nulls: bool = False,
    within: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique on ``key`` plus the ``within`` columns.

    The table is broadcast if it fits. Otherwise both sides are shuffled, with hot keys salted to
    spread their rows across partitions. If ``hot`` is omitted, hot keys are detected from ``rows``;
    pass ``skew_of`` to sample that instead when ``rows`` is expensive to compute. ``match_nulls``
    enables null-safe equality. ``partitions`` sets the partition count of a shuffle join.
    """
    join_keys = [key, *within]
    if fits_broadcast(table):
        return _join_on_keys(rows, F.broadcast(table), join_keys, how, match_nulls)
    if hot is None:
        hot = find_hot_keys(rows if skew_of is None else skew_of, key, partitions)
    lookup_df = table if match_nulls else prefilter_by_keys(table, rows, join_keys)
    salted_dfs = with_salt(rows, key, hot), replicate_hot_keys(lookup_df, key, hot)
    if partitions:
        salted_dfs = [
            df.repartition(partitions, *join_keys, SALT_COL) for df in salted_dfs
        ]
    return _join_on_keys(*salted_dfs, [*join_keys, SALT_COL], how, match_nulls).drop(
        SALT_COL
    )


def with_salt(rows: DataFrame, key: str, hot: Mapping[Any, int]) -> DataFrame:
    """Add a salt column for a join on ``key`` and ``SALT_COL``.

    The salt is a hash of the row's numeric columns and input partition id, so duplicate rows can
    also be spread out, and a retried task assigns the same salts.
    """
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    row_hash = F.hash(F.spark_partition_id(), *numeric_cols)
    return _with_salt_count(rows, key, hot).withColumn(
        SALT_COL, F.pmod(row_hash, F.col(SALT_COL))
    )


def with_salt_by(
    rows: DataFrame, key: str, hot: Mapping[Any, int], hash_col: str
) -> DataFrame:
    """Add a salt column so that rows with the same ``key`` and ``hash_col`` share a salt."""
    return _with_salt_count(rows, key, hot).withColumn(
        SALT_COL, F.pmod(F.hash(hash_col), F.col(SALT_COL))
    )


def replicate_hot_keys(table: DataFrame, key: str, hot: Mapping[Any, int]) -> DataFrame:
    """Prepare the lookup side of a salted join. Only hot key rows are replicated, once per salt."""
    salts = F.sequence(F.lit(0), F.col(SALT_COL) - 1)
    return _with_salt_count(table, key, hot).withColumn(SALT_COL, F.explode(salts))


@contextmanager
def kept_in_place(side: DataFrame, key: str) -> Iterator[DataFrame]:
    """Partition, sort and cache a salted side so that repeated joins shuffle only the other."""
    partitioned_df = side.repartition(
        get_shuffle_partitions(side.sparkSession), key, SALT_COL
    )
    cached_df = partitioned_df.sortWithinPartitions(key, SALT_COL).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys present in ``rows`` with a broadcast semi join.

    This costs only a scan and avoids shuffling the whole table to join one small batch. The table
    is returned unchanged if it can be broadcast itself, or if the keys are too large to broadcast.
    """
    keys_df = rows.select(*join_keys).distinct()
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    return table.join(F.broadcast(keys_df), list(join_keys), "left_semi")


def anti_join(
    rows: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``existing_df``. ``rows`` must be unique on ``join_keys``."""
    return rows.join(
        prefilter_by_keys(existing_df.select(*join_keys), rows, join_keys),
        list(join_keys),
        "left_anti",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _with_salt_count(side: DataFrame, key: str, hot: Mapping[Any, int]) -> DataFrame:
    key_type = side.schema[key].dataType
    if len(hot) > _MAX_LITERAL_KEYS:
        salt_counts_df = create_small_dataframe(
            side.sparkSession,
            hot.items(),
            build_schema(_hot=key_type, **{SALT_COL: INT}),
        )
        joined_df = side.join(
            F.broadcast(salt_counts_df), F.col(key).eqNullSafe(F.col("_hot")), "left"
        )
        return joined_df.drop("_hot").fillna({SALT_COL: 1})
    non_null_hot_keys = {
        value: count for value, count in hot.items() if value is not None
    }
    salt_count_map = F.create_map(
        *map(F.lit, chain.from_iterable(non_null_hot_keys.items()))
    )
    salt_count = (
        F.when(F.col(key).isNull(), hot.get(None, 1))
        .when(
            F.col(key).isin(*non_null_hot_keys),
            salt_count_map.cast(MapType(key_type, INT))[F.col(key)],
        )
        .otherwise(1)
    )
    return side.withColumn(SALT_COL, salt_count)


def _join_on_keys(
    rows: DataFrame, table: DataFrame, join_keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return rows.join(table, join_keys, how)
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
