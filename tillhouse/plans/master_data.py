"""Jobs for master data that changes over time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sale_amount
from tillhouse.functions.text import cut_to_fit
from tillhouse.operators import master as master_rows
from tillhouse.operators.joins import lookup, union_all
from tillhouse.schemas import MASTER_DATA
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import resolve_output_location
from tillhouse.sources.tables import read_table, write_table


def upsert_master_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the master updates and write one current master row per product.

    A product's latest update overwrites all its attributes. Rows without a product id are
    quarantined. ``merge_action`` indicates whether a product was kept, updated or inserted.
    """
    master_df, updates_df = _read_master_and_updates(spark, data_dir)
    deduplicated_df = master_rows.deduplicate_master(master_df)
    existing_keys_df = deduplicated_df.select(
        "product_id", F.lit(True).alias("was_known")
    )
    merge_action = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("was_known"), "updated")
        .otherwise("inserted")
    )
    current_df = (
        master_rows.get_latest_versions(deduplicated_df, updates_df)
        .join(existing_keys_df, "product_id", "left")
        .select(*MASTER_DATA.names, "update_id", merge_action.alias("merge_action"))
    )
    is_null_key = F.col("product_id").isNull()
    rejected_df = union_all(
        [updates_df.filter(is_null_key).distinct(), master_df.filter(is_null_key)]
    )

    write = partial(write_table, resolve_output_location(spark, output_dir))
    written_df, _ = run_concurrently(
        spark,
        [
            partial(write, "current_master_data", current_df),
            partial(write, "rejected_master_data", rejected_df),
        ],
    )
    return written_df


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's price history as numbered validity periods without gaps or overlaps."""
    periods_df = master_rows.build_price_periods(
        master_rows.build_price_versions(*_read_master_and_updates(spark, data_dir))
    )
    return write_table(
        resolve_output_location(spark, output_dir), "product_price_history", periods_df
    )


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed message's sale amount using the price as of its order time."""
    message_columns = ["message_id", "product_id", "ordered_at"]
    messages_df = read_table(
        spark, data_dir, "transaction_feed", *message_columns, "quantity"
    ).distinct()
    versions_df = master_rows.build_price_versions(
        *_read_master_and_updates(spark, data_dir)
    )
    sale = sale_amount(F.col("quantity"), F.col("product_price"))
    priced_df = master_rows.with_price_as_of(messages_df, versions_df, "ordered_at")
    return priced_df.select(
        *message_columns, "update_id", "product_price", sale.alias("sale")
    )


def pending_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrived and matched feed messages per day, along with the running backlog.

    A message is matched on arrival if its product is in master data, and otherwise as soon as an
    update for that product has been received.
    """
    master_df, updates_df = _read_master_and_updates(spark, data_dir)
    update_times_df = updates_df.select(
        "product_id", F.col("received_at").alias("known_at")
    )
    products_df = (
        union_all([update_times_df, master_df.select("product_id")])
        .groupBy("product_id")
        .agg(
            F.min("known_at").alias("known_at"),
            F.max(F.isnull("known_at")).alias("in_master"),
        )
    )
    columns = ("message_id", "received_at", "product_id")
    feed_df = read_table(spark, data_dir, "transaction_feed", *columns)
    messages_df = master_rows.drop_null_product_ids(feed_df).distinct()

    received_at = F.col("received_at")
    matched_at = F.when(F.col("in_master"), received_at).when(
        F.col("known_at").isNotNull(), F.greatest(received_at, "known_at")
    )
    events_df = (
        lookup(messages_df, products_df, "product_id", "left", skew_of=feed_df)
        .select(
            received_at.alias("arrival"),
            matched_at.alias("match"),
            (matched_at > received_at).alias("waited"),
        )
        .unpivot("waited", ["arrival", "match"], "event", "moment")
        .filter(F.col("moment").isNotNull())
    )
    is_match = F.col("event") == "match"
    daily_counts_df = events_df.groupBy(
        F.col("moment").cast("date").alias("backlog_date")
    ).agg(
        F.count_if(~is_match).alias("arrived"),
        F.count_if(is_match).alias("matched"),
        F.count_if(is_match & F.col("waited")).alias("matched_after_wait"),
    )
    # An unpartitioned window is safe here: there is one row per day regardless of feed size.
    cumulative_window = Window.orderBy("backlog_date")
    return daily_counts_df.withColumn(
        "waiting", F.sum(F.col("arrived") - F.col("matched")).over(cumulative_window)
    )


def product_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that differ between the product dimension and master data."""
    dimension_df = read_table(spark, data_dir, "product_dimension").select(
        "product_id",
        F.lit(True).alias("is_stored"),
        F.col("product_name").alias("stored_name"),
        F.col("product_price").alias("stored_price"),
    )
    catalogue_df = master_rows.product_catalogue(
        read_table(spark, data_dir, "master_data")
    ).select(
        "product_id",
        cut_to_fit("product_name").alias("master_name"),
        F.col("product_price").alias("master_price"),
    )
    name_changed = ~F.col("stored_name").eqNullSafe(F.col("master_name"))
    price_changed = ~F.col("stored_price").eqNullSafe(F.col("master_price"))
    drift = (
        F.when(F.col("is_stored").isNull(), "new")
        .when(F.col("master_price").isNull(), "retired")
        .when(name_changed & price_changed, "both")
        .when(name_changed, "name")
        .when(price_changed, "price")
    )
    return (
        dimension_df.join(catalogue_df, "product_id", "full")
        .withColumn("drift", drift)
        .filter(F.col("drift").isNotNull())
        .select(
            "product_id",
            "drift",
            "stored_name",
            "master_name",
            "stored_price",
            "master_price",
        )
    )


def _read_master_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "master_data"), read_table(
        spark, data_dir, "master_updates"
    )
