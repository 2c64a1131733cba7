"""Repeat purchase propensity scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.nulls import all_not_null
from tillhouse.models.features import feature_vector
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import StarSchema

_DAYS_PER_YEAR = 365


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | str = "2019-10-01",
    horizon_days: int = 92,
) -> DataFrame:
    """Predict each customer's probability of buying within ``horizon_days`` from ``start``.

    Only sales before ``start`` are read. A logistic regression is trained on two historical
    snapshots whose labels are known by then: one horizon earlier, to capture recent behaviour, and
    one year earlier, to capture seasonality.
    """
    sales = StarSchema(spark, data_dir).sales(
        "customer_id",
        "order_id",
        where=all_not_null("customer_id"),
        on_days=F.col("order_date") < str(start),
    )
    orders = sales.groupBy("customer_id", "order_id").agg(
        F.datediff(F.lit(str(start)), F.max("order_date")).alias("days_ago")
    )
    snapshots = materialize(_build_customer_snapshots(orders, horizon_days)).select(
        "*", _build_features()
    )
    train_df = snapshots.filter("moved_back > 0")
    current_df = snapshots.filter("moved_back = 0")

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        # Logistic regression needs both classes, so fall back to the smoothed base rate.
        scored_df = current_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=1e-3 + 1 / num_examples,
            tol=1e-3,
            predictionCol="probability",
        )
        scored_df = estimator.fit(train_df).transform(current_df)
    return scored_df.select("customer_id", "recency_days", "order_count", "probability")


def _build_customer_snapshots(orders: DataFrame, horizon_days: int) -> DataFrame:
    """Build current and historical point-in-time customer features, with repeat purchase labels."""
    snapshot_offsets = sorted({0, horizon_days, max(_DAYS_PER_YEAR, horizon_days)})
    age_days = F.col("days_ago") - F.col("moved_back")
    return (
        orders.withColumn("moved_back", F.explode(F.lit(snapshot_offsets)))
        .groupBy("customer_id", "moved_back")
        .agg(
            F.min(F.when(age_days > 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(F.when(age_days > 0, F.col("order_id"))).alias("order_count"),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_orders"),
            F.count_if(age_days.between(1, _DAYS_PER_YEAR)).alias("orders_in_year"),
            F.max(age_days.between(1 - horizon_days, 0).cast("int")).alias("label"),
        )
        .filter(all_not_null("recency_days"))
    )


def _build_features() -> Column:
    count_cols = (
        "recency_days",
        "tenure_days",
        "order_count",
        "recent_orders",
        "orders_in_year",
    )
    # Expected number of orders since the last purchase, at the customer's historical order rate.
    missed_orders = F.col("order_count") * F.col("recency_days") / F.col("tenure_days")
    is_same_season = F.col("moved_back") % _DAYS_PER_YEAR == 0
    return feature_vector(
        [*map(F.log1p, count_cols), F.log1p(missed_orders), is_same_season]
    )
