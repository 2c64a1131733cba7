"""Primary and foreign key checks. Parquet can't enforce constraints, so jobs validate them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, union_all
from tillhouse.schemas import key_column
from tillhouse.sources.scratch import ScratchSpace


def count_rows_by_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``table_name`` and ``key_value``, including null keys."""
    keys_df = union_all(
        df.select(
            F.lit(name).alias("table_name"), F.col(key_column(name)).alias("key_value")
        )
        for name, df in tables.items()
    )
    return keys_df.groupBy("table_name", "key_value").agg(
        F.count("*").alias("row_count")
    )


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``count_rows_by_key`` rows for null or duplicate primary keys."""
    return count_rows_by_key(tables).filter(
        F.col("key_value").isNull() | (F.col("row_count") > 1)
    )


def find_foreign_key_violations(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``column_name``, ``missing_key`` and fact row count of each orphaned foreign key.

    The fact table is scanned once for all foreign keys and aggregated before the join, so a hot key
    contributes only one row to the join.
    """
    key_cols = [key_column(name) for name in dimensions]
    fact_keys_df = (
        fact_df.select(F.posexplode(F.array(*key_cols)).alias("column", "missing_key"))
        .filter(F.col("missing_key").isNotNull())
        .groupBy("column", "missing_key")
        .agg(F.count("*").alias("fact_rows"))
    )
    dimension_keys_df = union_all(
        df.select(
            F.lit(index).alias("column"), F.col(key_cols[index]).alias("missing_key")
        )
        for index, df in enumerate(dimensions.values())
    )
    return fact_keys_df.join(
        dimension_keys_df, ["column", "missing_key"], "left_anti"
    ).select(
        F.get(F.lit(key_cols), "column").alias("column_name"),
        "missing_key",
        "fact_rows",
    )


def with_unknown_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Add ``unknown_keys``, the names of each row's foreign key columns with orphaned values.

    Joins the fact table to the small set of violations rather than to the full dimensions.
    """
    violations_df = scratch.store(find_foreign_key_violations(fact_df, dimensions))
    key_cols = [key_column(name) for name in dimensions]
    flagged_df = fact_df
    for key in key_cols:
        missing_keys_df = violations_df.filter(F.col("column_name") == key).drop(
            "fact_rows"
        )
        flagged_df = lookup(
            flagged_df,
            missing_keys_df.toDF(f"_unknown_{key}", key),
            key,
            "left",
            skew_of=fact_df,
        )
    unknown_keys = F.array_compact(F.array(*[f"_unknown_{key}" for key in key_cols]))
    return flagged_df.select(*fact_df.columns, unknown_keys.alias("unknown_keys"))


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order, file layout and location."""
    row_hash = F.xxhash64(*[F.isnull(column) for column in df.columns], *df.columns)
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{row_count}-rows-{int(hash_sum or 0) % 2**64:016x}"
