"""Data quality checks for the sources and the warehouse. They report violations without failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import total
from tillhouse.operators.enrichment import LOADED, classify_transactions
from tillhouse.operators.integrity import (
    find_foreign_key_violations,
    primary_key_violations,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans.enrichment import read_sources
from tillhouse.schemas import COUNT, INT, TEXT, key_column, build_schema
from tillhouse.session import create_small_dataframe
from tillhouse.sources.scratch import resolve_output_location
from tillhouse.sources.tables import read_table, write_table

_KEYED_TABLES = (*schemas.STAR_TABLES, "master_data", "transaction_feed")

# The source table that provides each dimension's attributes.
_DIMENSION_SOURCE_TABLES = {
    "customer": "sales_transactions",
    "product": "master_data",
    "store": "master_data",
    "supplier": "master_data",
}


def check_primary_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that primary keys in the warehouse, master data and feed are non-null and unique.

    Writes each violating key with its row count, and returns one pass/fail result per table.
    """
    tables = {name: read_table(spark, data_dir, name) for name in _KEYED_TABLES}
    output = resolve_output_location(spark, output_dir)
    violations_df = write_table(
        output, "primary_key_violations", primary_key_violations(tables)
    )

    is_null_key = F.col("key_value").isNull()
    row_count = F.col("row_count")
    violation_counts_df = violations_df.groupBy("table_name").agg(
        F.sum(F.when(is_null_key, row_count)).alias("null_keys"),
        F.count("key_value").alias("repeated_keys"),
        F.sum(F.when(~is_null_key, row_count - 1)).alias("surplus_rows"),
    )
    row_counts_df = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.lit(key_column(name)).alias("key_column"),
            F.count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )
    results_df = row_counts_df.join(violation_counts_df, "table_name", "left").fillna(0)
    return results_df.withColumn(
        "passed", F.col("null_keys") + F.col("repeated_keys") == 0
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table foreign keys that are missing from their dimensions. Nulls are allowed."""
    dimensions = {
        name: read_table(spark, data_dir, name) for name in schemas.DIMENSIONS
    }
    return find_foreign_key_violations(
        read_table(spark, data_dir, "sales_fact"), dimensions
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension ids with conflicting attribute values in the sources."""

    def read_member_attributes(entity: str, source_table: str) -> DataFrame:
        key, *attributes = schemas.DIMENSIONS[f"{entity}_dimension"].names
        return read_table(spark, data_dir, source_table).select(
            F.lit(entity).alias("dimension_name"),
            F.col(key).alias("member_id"),
            *[
                F.col(name).alias(f"attribute_{index}")
                for index, name in enumerate(attributes)
            ],
        )

    attributes_df = union_all(
        read_member_attributes(entity, source_table)
        for entity, source_table in _DIMENSION_SOURCE_TABLES.items()
    )
    versions_df = (
        attributes_df.filter(F.col("member_id").isNotNull())
        .groupBy(*attributes_df.columns)
        .count()
    )
    version_counts_df = versions_df.groupBy("dimension_name", "member_id").agg(
        F.count("*").alias("version_count"), F.sum("count").alias("row_count")
    )
    return version_counts_df.filter(F.col("version_count") > 1)


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for nulls, blanks, distinct values and over-length strings."""
    table_names = ("sales_transactions", "master_data")
    return union_all(
        _profile(name, read_table(spark, data_dir, name)) for name in table_names
    )


def _profile(table_name: str, df: DataFrame) -> DataFrame:
    """Compute value counts for every column in a single scan, then derive all metrics from them."""

    def build_value_struct(name: str) -> Column:
        value, null = F.col(name), F.lit(None)
        text, number = (
            (value, null) if df.schema[name].dataType == TEXT else (null, value)
        )
        return F.struct(
            text.cast(TEXT).alias("text"), number.cast(COUNT).alias("number")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    unpivoted_df = df.select(
        F.posexplode(F.array(*map(build_value_struct, df.columns))).alias(
            "column", "cell"
        )
    )
    value_counts_df = unpivoted_df.groupBy("column", "cell.text", "cell.number").count()
    # Add a placeholder row (null count) per column so an empty table's columns are still reported.
    placeholders_df = create_small_dataframe(
        df.sparkSession, zip(range(len(df.columns))), build_schema(column=INT)
    )
    max_lengths = F.array(
        *[F.lit(schemas.MAX_TEXT_LENGTHS.get(name)) for name in df.columns]
    )
    is_not_null = F.col("text").isNotNull() | F.col("number").isNotNull()
    return (
        union_all([value_counts_df, placeholders_df])
        .groupBy(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(df.columns), "column").alias("column_name"),
        )
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            count_rows_where(F.trim("text") == "").alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
            count_rows_where(F.length("text") > F.get(max_lengths, "column")).alias(
                "too_long_count"
            ),
        )
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for all source rows of a load, by order month and outcome."""
    is_loaded = F.col("outcome") == LOADED
    classified_df = classify_transactions(*read_sources(spark, data_dir))
    return classified_df.groupBy(
        F.trunc("order_date", "month").alias("order_month"), "outcome"
    ).agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
        total(F.when(is_loaded, F.col("sale"))).alias("loaded_sales"),
        F.count_if(is_loaded & (F.col("product_price") == 0)).alias("zero_price_rows"),
    )
