"""Sales forecasts by store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_date
from tillhouse.functions.money import total
from tillhouse.models.seasonality import learn_traffic
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import StarSchema

_BASELINE_DAYS = 365

# A store's recent level is used if it is over _CHANGE_THRESHOLD standard errors from its long-run level.
_RECENT_HALF_LIFE_DAYS = 21
_CHANGE_THRESHOLD = 4


def store_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | str = "2019-12-01",
    days: int = 31,
    half_life_days: float = 180.0,
) -> DataFrame:
    """Forecast each store's daily sales for ``days`` days from ``start``, using earlier sales.

    The forecast is the day's expected traffic, estimated across all stores, times the store's sales
    per unit of traffic. That ratio is exponentially weighted with ``half_life_days``, or with the
    recent half-life if the last few weeks show a level shift. ``baseline_sales`` is the mean of the
    previous 365 days, included for comparison.
    """
    star = StarSchema(spark, data_dir)
    start = as_date(start)
    order_date = F.col("order_date")
    daily_sales = materialize(
        star.sales("store_id", "sale", on_days=order_date < str(start))
        .groupBy("store_id", order_date)
        .agg(
            F.count("*").alias("lines"),
            total("sale").alias("sales"),
            F.sum(F.col("sale").cast("double") ** 2).alias("squares"),
        )
    )
    traffic = learn_traffic(daily_sales, through=start + dt.timedelta(days - 1))

    start_date = F.lit(str(start)).cast("date")
    age_days = F.datediff(start_date, order_date)

    def estimate_level(half_life: float) -> tuple[Column, Column]:
        """Return a store's weighted sales per unit of traffic and its standard error."""
        weight = F.pow(0.5, age_days / half_life)
        weighted_traffic = (
            traffic.filter(age_days > 0)
            .agg(F.sum(weight * F.col("traffic")))
            .first()[0]
            or 1.0
        )
        variance = F.sum(weight**2 * F.col("squares"))
        return (
            F.sum(weight * F.col("sales")) / weighted_traffic,
            F.sqrt(variance) / weighted_traffic,
        )

    (long_run_level, long_run_se), (recent_level, recent_se) = estimate_level(
        half_life_days
    ), estimate_level(_RECENT_HALF_LIFE_DAYS)
    # Low-sales periods have a small standard error, so use the scaled long-run error as a floor.
    std_error = F.greatest(
        recent_se, long_run_se * (half_life_days / _RECENT_HALF_LIFE_DAYS) ** 0.5
    )
    has_level_shift = (
        F.abs(recent_level - long_run_level) > _CHANGE_THRESHOLD * std_error
    )
    store_stats = daily_sales.groupBy("store_id").agg(
        F.sum(F.when(age_days <= _BASELINE_DAYS, F.col("sales")))
        .cast("double")
        .alias("recent_sales"),
        F.when(has_level_shift, recent_level).otherwise(long_run_level).alias("level"),
    )
    forecast = F.col("traffic") * F.col("level")
    return (
        star.table("store_dimension")
        .join(store_stats, "store_id", "left")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("order_date", F.date_add(start_date, "offset"))
        .join(traffic, "order_date", "left")
        .select(
            "store_id",
            order_date.alias("forecast_date"),
            (F.zeroifnull("recent_sales") / _BASELINE_DAYS).alias("baseline_sales"),
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_sales"),
        )
    )
