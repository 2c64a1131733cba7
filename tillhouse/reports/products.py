"""Reports by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_weekend, month_index
from tillhouse.functions.money import to_exact_fraction, share, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.ordered import with_window_columns, partition_by_range
from tillhouse.schemas import MONEY, TOTAL
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import StarSchema


def top_weekend_products(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by Saturday and Sunday order line count, across all years."""
    star = StarSchema(spark, data_dir)
    counts = (
        star.sales("product_id", on_days=is_weekend(F.col("order_date")))
        .groupBy("product_id")
        .agg(F.count("*").alias("weekend_sales_count"))
    )
    return (
        _join_product_names(star, counts)
        .orderBy(F.desc("weekend_sales_count"), "product_id")
        .limit(k)
    )


def product_quarterly_sales(
    spark: SparkSession, data_dir: str, *, year: int = 2019
) -> DataFrame:
    """Return each product's sales in ``year``, pivoted by quarter, with a yearly total."""

    def sum_quarter_sales(quarter: int) -> Column:
        sale = F.when(F.quarter("order_date") == quarter, F.col("sale"))
        return F.sum(sale.otherwise(F.lit(0).cast(MONEY))).alias(f"q{quarter}_sales")

    star = StarSchema(spark, data_dir)
    totals = (
        star.sales_of_year(year, "product_id", "sale")
        .groupBy("product_id")
        .agg(
            *map(sum_quarter_sales, (1, 2, 3, 4)),
            F.sum("sale").alias("total_yearly_sales"),
        )
    )
    return _join_product_names(star, totals).orderBy("product_id")


def weekend_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's weekend and weekday sales, averaged over date dimension days."""
    star = StarSchema(spark, data_dir)
    on_weekend = is_weekend(F.col("order_date"))
    totals = (
        star.dated_sales("product_id", "sale", where=all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count_if(on_weekend).alias("weekend_lines"),
            F.count_if(~on_weekend).alias("weekday_lines"),
            total(F.when(on_weekend, F.col("sale"))).alias("weekend_sales"),
            total(F.when(~on_weekend, F.col("sale"))).alias("weekday_sales"),
        )
    )
    weekend_day_count, weekday_count = (
        star.days().agg(F.count_if(on_weekend), F.count_if(~on_weekend)).first()
    )
    avg_weekend_sales = share(F.col("weekend_sales"), F.lit(weekend_day_count))
    avg_weekday_sales = share(F.col("weekday_sales"), F.lit(weekday_count))
    return totals.withColumn(
        "weekend_ratio", share(avg_weekend_sales, avg_weekday_sales)
    )


def product_abc_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2019,
    a_share: float = 0.8,
    b_share: float = 0.95,
) -> DataFrame:
    """Rank products by sales in ``year`` and assign ABC classes by cumulative sales share.

    A product is class A if higher-ranked products account for less than ``a_share`` of total sales,
    B if less than ``b_share``, and C otherwise. Only products with positive totals are included.
    """
    star = StarSchema(spark, data_dir)
    product_sales = F.col("total_sales")
    totals = (
        star.sales_of_year(year, "product_id", "sale")
        .groupBy(F.year("order_date").alias("sales_year"), "product_id")
        .agg(total("sale").alias("total_sales"))
        .filter(product_sales > 0)
    )
    sort_order = ["sales_year", product_sales.desc(), "product_id"]
    partitioned = partition_by_range(
        star.known(totals, "product_dimension"), sort_order
    )
    ranked = with_window_columns(
        partitioned,
        "sales_year",
        sums={"sales_rank": F.lit(1), "through": product_sales},
    )
    cumulative_sales = F.col("through").cast(TOTAL)
    grand_total = partitioned.agg(total(product_sales)).scalar()

    def is_preceding_share_below(threshold: float) -> Column:
        fraction = to_exact_fraction(threshold)
        return (
            cumulative_sales - product_sales
        ) * fraction.denominator < grand_total * fraction.numerator

    abc_class = (
        F.when(is_preceding_share_below(a_share), "A")
        .when(is_preceding_share_below(b_share), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        cumulative_sales.alias("cumulative_sales"),
        abc_class.alias("abc_class"),
    )


def idle_products(spark: SparkSession, data_dir: str, *, days: int = 90) -> DataFrame:
    """Return products with no purchases in the last ``days`` days, including those never sold.

    The period ends on the latest purchase date across all products. Returns and other lines without
    a positive sale amount do not count as purchases.
    """
    star = StarSchema(spark, data_dir)
    purchases = star.dated_sales("product_id", "sale", where=F.col("sale") > 0)
    last_sale_dates = materialize(
        purchases.groupBy("product_id").agg(F.max("order_date").alias("last_sale_date"))
    )
    reference_date = last_sale_dates.agg(F.max("last_sale_date")).scalar()
    return (
        star.table("product_dimension", "product_id", "product_name")
        .join(last_sale_dates, "product_id", "left")
        .withColumn("idle_days", F.datediff(reference_date, "last_sale_date"))
        .filter(F.col("last_sale_date").isNull() | (F.col("idle_days") >= days))
    )


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear trend to each product's monthly sales to show growth or decline.

    All products use the same range, from the first to the last month with any sale. Months without
    sales count as 0 and do not affect the regression sums, so no rows are generated for them.
    """
    sales = StarSchema(spark, data_dir).dated_sales(
        "product_id", "sale", where=all_not_null("product_id")
    )
    product_stats = materialize(
        sales.groupBy("product_id", month_index(F.col("order_date")).alias("month"))
        .agg(total("sale").alias("sales"))
        .groupBy("product_id")
        .agg(
            F.count("*").cast("int").alias("active_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            total("sales").alias("sales"),
            F.sum(F.col("month") * F.col("sales")).alias("moment"),
        )
    )
    bounds = product_stats.agg(
        F.zeroifnull(F.min("first_month")), F.zeroifnull(F.max("last_month"))
    )
    first_month, last_month = bounds.first()
    month_count = last_month - first_month + 1
    # Equals 2 * sum(sales * (month - midpoint)). This is exact, so constant sales give a slope of 0.
    slope_numerator = 2 * F.col("moment") - (first_month + last_month) * F.col("sales")
    return product_stats.select(
        "product_id",
        "active_months",
        share(F.col("sales"), F.lit(month_count)).alias("mean_monthly_sales"),
        share(slope_numerator, F.lit(month_count * (month_count**2 - 1) / 6)).alias(
            "slope"
        ),
    )


def _join_product_names(star: StarSchema, totals: DataFrame) -> DataFrame:
    return star.table("product_dimension", "product_id", "product_name").join(
        totals, "product_id"
    )
