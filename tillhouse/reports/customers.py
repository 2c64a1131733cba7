"""Reports by customer."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import share, total
from tillhouse.operators.ordered import compute_exact_quantiles, value_counts
from tillhouse.schemas import GRAND_TOTAL
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import StarSchema

_QUINTILES = {f"fifth_{quintile}": Fraction(quintile, 5) for quintile in (1, 2, 3, 4)}


def get_customer_ranking_order() -> list[Column]:
    """Return the sort order for customer rankings: spend, then distinct products, then id."""
    return [
        F.desc("total_sales"),
        F.desc("unique_products_purchased"),
        F.asc("customer_id"),
    ]


def top_customers(
    spark: SparkSession, data_dir: str, *, year: int = 2019, k: int = 5
) -> DataFrame:
    """Return the top ``k`` customers by spend in ``year``, with their distinct product counts."""
    star = StarSchema(spark, data_dir)
    totals = (
        star.sales_of_year(year, "customer_id", "product_id", "sale")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_id").alias("unique_products_purchased"),
            F.sum("sale").alias("total_sales"),
        )
    )
    customer_names = star.table("customer_dimension", "customer_id", "customer_name")
    return (
        customer_names.join(totals, "customer_id")
        .orderBy(*get_customer_ranking_order())
        .limit(k)
    )


def compute_customer_activity(star: StarSchema) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``total_sales`` per customer in the dimension.

    Recency is relative to the latest order date across those customers.
    """
    totals = (
        star.dated_sales("customer_id", "order_id", "sale")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            total("sale").alias("total_sales"),
        )
    )
    customers = materialize(star.known(totals, "customer_dimension"))
    reference_day = customers.agg(F.max(F.unix_date("last_day"))).first()[0]
    recency = F.lit(reference_day).cast("int") - F.unix_date("last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "total_sales"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend (RFM).

    A score increases by one for each full 20% of customers with a strictly worse value. This only
    requires the four quintile boundaries, which avoids ranking every customer.
    """
    customers = compute_customer_activity(StarSchema(spark, data_dir))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_sales"),
    }
    metric_values = customers.select(
        *[metric.cast(GRAND_TOTAL).alias(name) for name, metric in metrics.items()]
    )
    counts = value_counts(
        metric_values.unpivot([], list(metrics), "score", "merit"), "score", "merit"
    )
    boundaries = {
        row["score"]: [row[name] for name in _QUINTILES]
        for row in compute_exact_quantiles(
            counts, "score", "merit", _QUINTILES
        ).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > boundary).cast("int")
                for boundary in boundaries.get(name, [])
            ),
            F.lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first purchase month."""
    star = StarSchema(spark, data_dir)
    monthly_sales = (
        star.dated_sales("customer_id", "sale")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sale").alias("sale"))
    )
    # Window partitions have at most one row per month. The whole cohort is active in month 0.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    return (
        star.known(monthly_sales, "customer_dimension")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), total("sale").alias("total_sales"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "total_sales",
        )
        .withColumn("retention", share(F.col("active_customers"), F.col("cohort_size")))
    )
