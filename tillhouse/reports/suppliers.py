"""Reports by supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, sales_periods
from tillhouse.functions.money import share, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.text import name_matches
from tillhouse.schemas import ID, INT, TOTAL, build_schema
from tillhouse.warehouse.star import StarSchema

SUPPLIER_MONTH_SCHEMA = build_schema(supplier_id=ID, sales_year=INT, sales_month=INT)


def supplier_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by supplier, year, quarter and month, with all subtotals and a grand total.

    Id and name are separate levels, so each supplier's total appears with and without its name.
    """
    star = StarSchema(spark, data_dir)
    return rollup_by_supplier(
        star.sales("supplier_id", "sale"), star.table("supplier_dimension")
    )


def rollup_by_supplier(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Roll up dated sales, pre-aggregating by month so only monthly rows are expanded per level."""
    periods = sales_periods(F.col("order_date"))
    monthly_sales = (
        sales.withColumns(periods)
        .groupBy("supplier_id", *periods)
        .agg(F.sum("sale").alias("sale"))
    )
    rollup_columns = [
        F.col(name) for name in ("supplier_id", "supplier_name", *periods)
    ]
    sales_with_names = monthly_sales.join(suppliers, "supplier_id")
    return sales_with_names.rollup(*rollup_columns).agg(
        F.sum("sale").cast(TOTAL).alias("total_sales")
    )


def supplier_months(sales: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by supplier, year and month, for batch or streaming input."""
    return (
        sales.filter(all_not_null("supplier_id"))
        .withColumns(sales_periods(F.col("order_date")))
        .groupBy(*SUPPLIER_MONTH_SCHEMA.names)
        .agg(F.count("*").alias("line_count"), total("sale").alias("monthly_sales"))
    )


def supplier_product_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    supplier: str = "DJI",
    year: int = 2019,
    matching: str = "exact",
) -> DataFrame:
    """Roll up a supplier's sales in ``year`` by product and month, with product subtotals.

    Includes every supplier whose name matches ``supplier``. See ``functions.text.name_matches`` for
    ``matching`` modes.
    """
    star = StarSchema(spark, data_dir)
    sales = star.join(
        star.sales_of_year(year, "supplier_id", "product_id", "sale"),
        "supplier_dimension",
        name_matches(F.col("supplier_name"), supplier, matching),
    )
    return (
        sales.groupBy("product_id", F.month("order_date").alias("sales_month"))
        .agg(F.sum("sale").alias("sale"))
        .join(star.table("product_dimension"), "product_id")
        .rollup(F.col("product_id"), F.col("product_name"), F.col("sales_month"))
        .agg(F.sum("sale").cast(TOTAL).alias("total_sales"))
        .filter(all_not_null("product_id"))
        .orderBy("product_id", "sales_month")
    )


def supplier_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each supplier's monthly sales.

    Growth is null when the baseline month has no sales or a total of zero or less.
    """
    star = StarSchema(spark, data_dir)
    monthly_sales = (
        star.dated_sales("supplier_id", "sale")
        .groupBy("supplier_id", F.trunc("order_date", "month").alias("month_start"))
        .agg(total("sale").alias("monthly_sales"))
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("month")

    def get_prior_sales(month_offset: int) -> Column:
        return F.max("monthly_sales").over(
            supplier_window.rangeBetween(-month_offset, -month_offset)
        )

    def compute_growth(baseline: Column) -> Column:
        return F.when(baseline > 0, share(F.col("monthly_sales") - baseline, baseline))

    return (
        star.known(monthly_sales, "supplier_dimension")
        .withColumn("month", month_index(F.col("month_start")))
        .withColumns(
            {
                "prior_month_sales": get_prior_sales(1),
                "prior_year_sales": get_prior_sales(12),
            }
        )
        .withColumn("month_growth", compute_growth(F.col("prior_month_sales")))
        .withColumn("year_growth", compute_growth(F.col("prior_year_sales")))
        .drop("month")
    )
