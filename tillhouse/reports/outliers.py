"""Sales distribution and outlier reports by product."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import exceeds_mean, mean_amount, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import compute_exact_quantiles, value_counts
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import StarSchema

_QUARTILES = {
    "lower_quartile": Fraction(1, 4),
    "median_sale": Fraction(1, 2),
    "upper_quartile": Fraction(3, 4),
}


def compute_product_means(sales: DataFrame) -> DataFrame:
    """Return each product's ``sale_sum``, ``sale_count`` and ``avg_sale``.

    Reports materialize this before joining it back to the sales, so the broadcast decision uses its
    actual size. A window function would put all rows for a hot product key in one task.
    """
    totals = sales.groupBy("product_id").agg(
        F.sum("sale").alias("sale_sum"), F.count("sale").alias("sale_count")
    )
    return totals.withColumn(
        "avg_sale", mean_amount(F.col("sale_sum"), F.col("sale_count"))
    )


def is_outlier(factor: float) -> Column:
    """Check whether ``sale`` exceeds ``factor`` times the mean from ``compute_product_means``."""
    return exceeds_mean(F.col("sale"), factor, F.col("sale_sum"), F.col("sale_count"))


def product_average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its product's mean sale. Null product ids form a single group."""
    sales = StarSchema(spark, data_dir).fact("transaction_id", "product_id", "sale")
    means = materialize(compute_product_means(sales).select("product_id", "avg_sale"))
    return lookup(sales, means, "product_id", match_nulls=True)


def sales_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 1.5
) -> DataFrame:
    """Return individual sales that exceed ``factor`` times their product's mean sale.

    Despite the column names, sales are not aggregated by day; ``daily_sales_outliers`` does that.
    """
    star = StarSchema(spark, data_dir)
    sales = star.sales("transaction_id", "product_id", "sale")
    sales_with_means = lookup(
        sales,
        materialize(compute_product_means(sales)),
        "product_id",
        skew_of=star.fact(),
    )
    return (
        star.join(sales_with_means.filter(is_outlier(factor)), "product_dimension")
        .orderBy("product_id", "order_date", "transaction_id")
        .select(
            "product_id",
            "product_name",
            "order_date",
            F.col("sale").alias("daily_sale"),
            F.col("avg_sale").alias("avg_daily_sale"),
        )
    )


def daily_sales_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 1.5
) -> DataFrame:
    """Find the days on which a product's sales exceed ``factor`` times its mean daily sales."""
    daily_sales = (
        StarSchema(spark, data_dir)
        .dated_sales("product_id", "sale")
        .filter(all_not_null("product_id", "sale"))
        .groupBy("product_id", "order_date")
        .agg(F.count("*").alias("line_count"), total("sale").alias("daily_sales"))
    )
    # Each window partition has at most one row per day, regardless of sales volume.
    product_window = Window.partitionBy("product_id")
    sales_sum = F.col("summed")
    day_count = F.col("days")
    return (
        daily_sales.withColumns(
            {
                "summed": F.sum("daily_sales").over(product_window),
                "days": F.count("*").over(product_window),
            }
        )
        .filter(exceeds_mean(F.col("daily_sales"), factor, sales_sum, day_count))
        .select(
            *daily_sales.columns,
            mean_amount(sales_sum, day_count, precision=24).alias("avg_daily_sales"),
        )
    )


def product_sale_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sale quartiles per product and count outliers beyond the 1.5 * IQR fences."""
    sales = (
        StarSchema(spark, data_dir)
        .fact("product_id", "sale")
        .filter(all_not_null("product_id", "sale"))
    )
    counts = value_counts(sales, "product_id", "sale")
    quartiles = compute_exact_quantiles(counts, "product_id", "sale", _QUARTILES)
    sale = F.col("sale")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")

    def count_outliers(distance: Column) -> Column:
        return F.sum(F.when(2 * distance > 3 * (q3 - q1), F.col("count")).otherwise(0))

    return (
        lookup(counts.select("product_id", "sale", "count"), quartiles, "product_id")
        .groupBy("product_id", F.col("n").alias("line_count"), *_QUARTILES)
        .agg(
            count_outliers(q1 - sale).alias("low_outliers"),
            count_outliers(sale - q3).alias("high_outliers"),
        )
    )
