"""Approximate reports that use fixed-size sketches at the cost of a small, bounded error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import sales_periods
from tillhouse.functions.nulls import all_not_null
from tillhouse.reports.suppliers import SUPPLIER_MONTH_SCHEMA
from tillhouse.sources.scratch import resolve_output_location
from tillhouse.sources.tables import write_table
from tillhouse.warehouse.star import StarSchema

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_supplier_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per supplier (monthly, yearly and all-time) and overall.

    Writes a sketch per supplier and month. All results are derived from those sketches rather than
    from the fact table.
    """
    keys = ("supplier_id", "customer_id")
    monthly_sketches = (
        StarSchema(spark, data_dir)
        .dated_sales(*keys, where=all_not_null(*keys))
        .withColumns(sales_periods(F.col("order_date")))
        .groupBy(*SUPPLIER_MONTH_SCHEMA.names)
        .agg(*_build_line_and_customer_aggregates())
    )
    output_location = resolve_output_location(spark, output_dir)
    return combine_customer_sketches(
        write_table(output_location, "supplier_customer_sketches", monthly_sketches)
    )


def combine_customer_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to every coarser grain, counting each customer once per group."""
    grain = (
        F.when(F.grouping("supplier_id") == 1, "all")
        .when(F.grouping("sales_year") == 1, "supplier")
        .when(F.grouping("sales_month") == 1, "year")
        .otherwise("month")
    )
    estimates = monthly_sketches.rollup(*SUPPLIER_MONTH_SCHEMA.names).agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return estimates.select(
        "grain", *SUPPLIER_MONTH_SCHEMA.names, "line_count", "approx_customers"
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate distinct customers over the trailing ``days`` for each store and day with sales."""
    keys = ("store_id", "customer_id")
    daily_sketches = (
        StarSchema(spark, data_dir)
        .dated_sales(*keys, where=all_not_null(*keys))
        .groupBy("store_id", "order_date")
        .agg(*_build_line_and_customer_aggregates())
        .withColumn("day", F.unix_date("order_date"))
    )
    # Each store has one bounded-size sketch per day, regardless of sales volume.
    trailing_window = (
        Window.partitionBy("store_id").orderBy("day").rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "store_id",
        "order_date",
        F.sum("line_count").over(trailing_window).alias("window_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(trailing_window)).alias(
            "approx_customers"
        ),
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale per store and year."""
    estimates = F.percentile_approx(
        "sale", list(_PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return (
        StarSchema(spark, data_dir)
        .dated_sales("store_id", "sale", where=all_not_null("store_id", "sale"))
        .groupBy("store_id", F.year("order_date").alias("sales_year"))
        .agg(
            F.count("*").alias("line_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
        )
    )


def _build_line_and_customer_aggregates() -> list[Column]:
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return [F.count("*").alias("line_count"), sketch.alias("customers")]
