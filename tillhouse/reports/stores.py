"""Reports by store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import share, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.text import name_matches
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import top_per_key
from tillhouse.schemas import TOTAL
from tillhouse.warehouse.star import StarSchema


def store_product_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "Tech Haven",
    product_id: int = 101,
    matching: str = "exact",
) -> DataFrame:
    """Return one product's sales by month of year for each store whose name matches ``store``.

    The same month in different years is aggregated into one row. See
    ``functions.text.name_matches`` for ``matching`` modes.
    """
    star = StarSchema(spark, data_dir)
    stores = star.table("store_dimension").filter(
        name_matches(F.col("store_name"), store, matching)
    )
    monthly_sales = (
        star.sales(
            "store_id", "product_id", "sale", where=F.col("product_id") == product_id
        )
        .groupBy("store_id", "product_id", F.month("order_date").alias("sales_month"))
        .agg(F.sum("sale").alias("store_product_monthly_sales"))
    )
    matched_sales = star.known(
        monthly_sales.join(stores, "store_id", "left_semi"), "product_dimension"
    )
    return matched_sales.select(*monthly_sales.columns).orderBy(
        "sales_month", "store_id"
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by sales per store and year, with their share of its sales."""
    star = StarSchema(spark, data_dir)
    group_keys = ["store_id", "sales_year"]
    product_totals = star.known(
        star.dated_sales(
            "store_id",
            "product_id",
            "sale",
            where=all_not_null("store_id", "product_id"),
        )
        .groupBy("store_id", F.year("order_date").alias("sales_year"), "product_id")
        .agg(total("sale").alias("total_sales")),
        "store_dimension",
        "product_dimension",
    )
    store_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("total_sales").alias("store_sales")
    )
    top_products = top_per_key(
        product_totals,
        group_keys,
        [F.desc("total_sales"), "product_id"],
        k,
        "sales_rank",
    )
    return (
        top_products.join(store_totals, group_keys)
        .join(star.table("product_dimension"), "product_id")
        .select(
            *group_keys,
            "sales_rank",
            "product_id",
            "product_name",
            "total_sales",
            share(F.col("total_sales"), F.col("store_sales")).alias("sales_share"),
        )
    )


def store_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every store and calendar day, with rolling 7-day and year-to-date totals."""
    star = StarSchema(spark, data_dir)
    # This array and the windows below are bounded by the date dimension, not by sales volume.
    all_dates = star.days().agg(F.collect_list("order_date")).scalar()
    date_spine = (
        star.table("store_dimension")
        .withColumn("days", all_dates)
        .select("store_id", F.explode("days").alias("order_date"))
    )
    daily_sales = (
        union_all([star.dated_sales("store_id", "sale"), date_spine])
        .groupBy("store_id", "order_date")
        .agg(total("sale").alias("daily_sales"))
    )
    seven_day_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("store_id", F.year("order_date")).orderBy(
        "order_date"
    )
    return star.known(daily_sales, "store_dimension").withColumns(
        {
            "seven_day_sales": F.sum("daily_sales").over(seven_day_window).cast(TOTAL),
            "year_to_date_sales": F.sum("daily_sales").over(ytd_window).cast(TOTAL),
        }
    )
