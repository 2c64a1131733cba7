"""Current prices, kept up to date from the stream of master data updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.master import (
    UPDATE_SORT_COLUMNS,
    deduplicate_master,
    get_latest_versions,
    with_validated_price,
)
from tillhouse.schemas import BOOLEAN, ID, TIMESTAMP, MONEY, build_schema
from tillhouse.sources.batch_tables import KeyedTable
from tillhouse.streaming.runner import RateLimit, StreamJob

_PRICES_SCHEMA = build_schema(
    product_id=ID,
    product_price=MONEY,
    price_valid=BOOLEAN,
    update_id=ID,
    received_at=TIMESTAMP,
)


def stream_current_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Seed a table of current prices from master data, then upsert each product's latest update.

    The latest update is held in state, so an out-of-order update never overwrites a newer one.
    Each micro-batch writes only the affected products.
    """
    job = StreamJob(spark, "current_prices", data_dir, output_dir, pace)
    prices_table = KeyedTable(
        job.output / "current_prices.parquet", _PRICES_SCHEMA, ["product_id"]
    )
    initial_prices = with_validated_price(deduplicate_master(job.table("master_data")))
    prices_table.start_with(
        initial_prices.withColumns(
            {"update_id": F.lit(None), "received_at": F.lit(None)}
        )
    )

    updates = job.stream("master_updates")
    latest_updates = get_latest_versions(
        updates.select("product_id", *UPDATE_SORT_COLUMNS, "product_price")
    )
    job.for_each_chunk(
        with_validated_price(latest_updates), prices_table.upsert, mode="update"
    )
    return prices_table.read()
