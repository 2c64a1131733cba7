"""Helpers for adding operator results to an input DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import estimate_size_bytes, lookup
from tillhouse.sources.scratch import ScratchSpace

KEY = "key"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MIN_BYTES_PER_TASK = 1 << 20


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for an operator's intermediate tables, which are deleted on exit.

    Within the block, a step's shuffle files are cleaned up once its table is written. Later steps
    recover from that table, so disk usage peaks at the largest step instead of accumulating.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input to parallelize expensive per-row work.

    Such a file usually has one row group, read by a single task. Other inputs are not shuffled.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    is_single_split = (
        size_bytes <= spark._jconf.filesMaxPartitionBytes()
        and len(df.inputFiles()) == 1
    )
    return df.repartition(n_partitions) if is_single_split and n_partitions > 1 else df


def document_key(*content_cols: str) -> Column:
    """Build a row key from ``doc_id`` and a content hash, since ids may be null or duplicated."""
    digest = F.xxhash64(*content_cols, *map(F.isnull, content_cols))
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(digest))


def to_keyed_rows(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``key`` as ``KEY`` and rename the input columns to placeholders to avoid collisions."""
    return rows.select(key, "*").toDF(KEY, *_placeholder_column_names(rows))


def restore_columns(
    keyed_df: DataFrame, rows: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo ``to_keyed_rows``: restore the column names of ``rows`` and append ``added_cols``."""
    overwritten_names = {name.lower() for name in added_cols}
    original_cols = [
        F.col(placeholder).alias(name)
        for placeholder, name in zip(_placeholder_column_names(rows), rows.columns)
        if name.lower() not in overwritten_names
    ]
    return keyed_df.select(*original_cols, *added_cols)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once even if filters use them."""
    keyed_df = to_keyed_rows(rows, F.explode(F.array(struct_col)))
    return restore_columns(
        keyed_df.select("*", f"{KEY}.*"), rows, *keyed_df.schema[KEY].dataType.names
    )


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, **defaults: Column
) -> DataFrame:
    """Left join ``results``, which must be unique on ``KEY``, and fill nulls from ``defaults``."""
    joined = lookup(to_keyed_rows(rows, key), results, KEY, "left")
    filled = joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    return restore_columns(filled, rows, *results.drop(KEY).columns)


def anti_join_by_key(rows: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` appears in the ``KEY`` column of ``excluded``."""
    return restore_columns(
        lookup(to_keyed_rows(rows, key), excluded.select(KEY).distinct(), KEY, "anti"),
        rows,
    )


def deduplicate_by_key(rows: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one row per key, in ``to_keyed_rows`` form. Keys must cover the text.

    Spark prunes duplicates map-side before the shuffle, so a hot key does not cause skew.
    """
    tiebreak_cols = [
        alias
        for alias, name in zip(_placeholder_column_names(rows), rows.columns)
        if name != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy(KEY).orderBy(F.struct(*tiebreak_cols).cast("string"))
    )
    return (
        to_keyed_rows(rows, key)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def _placeholder_column_names(rows: DataFrame) -> list[str]:
    return [f"_column_{index}" for index in range(len(rows.columns))]
