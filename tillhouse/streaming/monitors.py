"""Streaming monitors for hourly sales, arrival rates and frequent products."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import micros_between, start_of_hour, start_of_minute
from tillhouse.functions.money import to_exact_fraction, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.enrichment import with_sale
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import top_rows
from tillhouse.schemas import COUNT, GRAND_TOTAL, ID, TIMESTAMP, build_schema
from tillhouse.sources.batch_tables import BatchTable, TotalsTable
from tillhouse.streaming.runner import RateLimit, StreamJob

# A message is late if the queue received it more than an hour after the order time.
LATE_AFTER_MICROS = 3_600_000_000

_HOURLY_SALES_SCHEMA = build_schema(
    store_id=ID,
    hour_start=TIMESTAMP,
    line_count=COUNT,
    late_lines=COUNT,
    total_sales=GRAND_TOTAL,
)
_COUNTERS_SCHEMA = build_schema(product_id=ID, lines=COUNT)


def stream_hourly_store_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Maintain sales totals per store and order hour. Late lines update their event-time hour."""
    job = StreamJob(spark, "hourly_store_sales", data_dir, output_dir, pace)
    feed = job.stream("transaction_feed").filter(
        all_not_null("ordered_at", "product_id")
    )
    messages = feed.select(
        "message_id", "received_at", "ordered_at", "product_id", "quantity"
    )
    prices = job.catalogue().select("product_id", "product_price", "store_id")
    keys = ["store_id", "hour_start"]
    hourly_table = TotalsTable(
        job.output / "hourly_store_sales.parquet", _HOURLY_SALES_SCHEMA, keys
    )

    def upsert_hourly_sales(batch_id: int, sales: DataFrame) -> None:
        hourly_sales = sales.groupBy(*keys).agg(
            F.count("*").alias("line_count"),
            F.count_if("is_late").alias("late_lines"),
            total("sale", GRAND_TOTAL).alias("total_sales"),
        )
        hourly_table.upsert(batch_id, hourly_sales)

    join = job.join_from("transaction_feed")
    hour_start = start_of_hour(F.col("ordered_at")).alias("hour_start")
    is_late = (_arrival_delay_micros() > LATE_AFTER_MICROS).alias("is_late")

    def build_sales_stream() -> DataFrame:
        sales = with_sale(job.each_message_once(messages), prices, join=join)
        return sales.select("store_id", hour_start, is_late, "sale")

    job.for_each_chunk(build_sales_stream, upsert_hourly_sales)
    return hourly_table.read()


def stream_arrival_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Track hourly deliveries, distinct messages, peak messages per minute and arrival delays."""
    job = StreamJob(spark, "arrival_rates", data_dir, output_dir, pace)
    deliveries = job.stream("transaction_feed").select(
        start_of_minute(F.col("received_at")).alias("minute"),
        "message_id",
        _arrival_delay_micros().alias("delay"),
    )

    def aggregate_by_minute() -> DataFrame:
        # Union all deliveries (null ID) with deduplicated messages to count both in one aggregation.
        combined = union_all(
            [deliveries.select("minute"), job.each_message_once(deliveries)]
        )
        return combined.groupBy("minute").agg(
            F.count_if(~all_not_null("message_id")).alias("deliveries"),
            F.count("message_id").alias("messages"),
            F.count_if(F.col("delay") > LATE_AFTER_MICROS).alias("late_messages"),
            F.max("delay").alias("max_delay_micros"),
        )

    def aggregate_by_hour(minute_metrics: DataFrame) -> DataFrame:
        return minute_metrics.groupBy(
            start_of_hour(F.col("minute")).alias("hour_start")
        ).agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            F.max("messages").alias("peak_per_minute"),
            F.sum("late_messages").alias("late_messages"),
            F.max("max_delay_micros").alias("max_delay_micros"),
        )

    # The aggregate grows with elapsed time, not feed volume, so each micro-batch rewrites all hours.
    rates_table = BatchTable(
        job.output / "arrival_rates.parquet",
        aggregate_by_hour(aggregate_by_minute()).schema,
    )

    def write_hourly_rates(batch_id: int, minute_metrics: DataFrame) -> None:
        rates_table.replace(batch_id, aggregate_by_hour(minute_metrics))

    job.for_each_chunk(aggregate_by_minute, write_hourly_rates, mode="complete")
    return rates_table.read()


def approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_share: float = 0.002,
    error: float = 0.001,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Find heavy-hitter products in the transaction stream using only ``1 / error`` counters.

    Every product with at least ``min_share`` of the lines is reported, and none with less than
    ``min_share - error``. Counts are underestimated by at most ``error`` times the total line count.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be positive and below the share to report.")
    job = StreamJob(spark, "frequent_products", data_dir, output_dir, pace)
    counters_table = BatchTable(
        job.output / "product_counters.parquet", _COUNTERS_SCHEMA
    )
    max_counters = math.ceil(1 / to_exact_fraction(error))

    def update_counters(batch_id: int, lines: DataFrame) -> None:
        counters_table.replace(
            batch_id,
            _merge_counters(counters_table.read(before=batch_id), lines, max_counters),
        )

    lines = (
        job.stream("sales_transactions")
        .select("product_id")
        .filter(all_not_null("product_id"))
    )
    job.for_each_chunk(lines, update_counters)

    counters = counters_table.read()
    threshold = to_exact_fraction(min_share) - to_exact_fraction(error)
    estimates = counters.filter(all_not_null("product_id")).select(
        "product_id",
        F.col("lines").alias("approx_lines"),
        counters.agg(F.max("lines")).scalar().alias("total_lines"),
    )
    return estimates.filter(
        F.col("approx_lines") * threshold.denominator
        >= F.col("total_lines") * threshold.numerator
    )


def _merge_counters(
    counters: DataFrame, lines: DataFrame, max_counters: int
) -> DataFrame:
    """Add lines to a Misra-Gries summary, as in "Mergeable Summaries" (Agarwal et al., 2012).

    Counts are summed per product, then the largest evicted count is subtracted from the rest.
    The row with a null ``product_id`` holds the exact total line count.
    """
    batch_counts = lines.rollup("product_id").agg(F.count("*").alias("lines"))
    merged = (
        counters.unionByName(batch_counts)
        .groupBy("product_id")
        .agg(F.sum("lines").alias("lines"))
    )
    top_counters = top_rows(
        merged, [F.desc("lines"), "product_id"], max_counters + 2, "rank"
    )
    evicted_count = F.max(
        F.when(F.col("rank") == max_counters + 2, F.col("lines"))
    ).over(Window.partitionBy())
    decrement = F.when(
        all_not_null("product_id"), F.zeroifnull(evicted_count)
    ).otherwise(0)
    return top_counters.withColumn("lines", F.col("lines") - decrement).filter(
        F.col("lines") > 0
    )


def _arrival_delay_micros() -> Column:
    return micros_between(F.col("ordered_at"), F.col("received_at"))
