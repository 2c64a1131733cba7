"""Batch jobs that load raw sources into the warehouse's star schema."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_date, micros_between
from tillhouse.operators.enrichment import OVERFLOW, classify_transactions
from tillhouse.operators.integrity import compute_fingerprint
from tillhouse.operators.master import build_late_catalogue, product_catalogue
from tillhouse.plans.enrichment import read_sources
from tillhouse.schemas import (
    DIMENSIONS,
    LATER_TRANSACTIONS_TABLE,
    STAR_TABLES,
    TRANSACTIONS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, resolve_output_location
from tillhouse.sources.tables import read_table
from tillhouse.warehouse.loader import Period, Warehouse
from tillhouse.warehouse.star import StarSchema


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Validate and enrich the transactions, and write them as a star schema in ``output_dir``.

    Rows with unknown products go to a pending table and invalid rows are quarantined with a
    rejection reason. The job is idempotent, including after a failure. A source that has changed
    since the last run would be loaded again in full, so it is rejected unless the caller names it
    as a new ``delivery``. Returns the written fact table joined with its dimension
    attributes.
    """
    warehouse = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    transactions_df, catalogue_df = read_sources(spark, data_dir)
    delivery_name = delivery or compute_fingerprint(transactions_df)
    if (
        not delivery
        and not warehouse.ledger.find(delivery_name)
        and warehouse.has_fact()
    ):
        raise ValueError(
            f"{warehouse.folder} holds another delivery. Name this one to add it."
        )
    warehouse.load(transactions_df, catalogue_df, delivery_name)
    return StarSchema(spark, warehouse.folder).flattened(*DIMENSIONS, how="left")


def incremental_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Append a delivery of transactions to an existing warehouse, exactly once.

    If ``output_dir`` has no warehouse yet, it is initialized from the star schema in ``data_dir``.
    Returns the full fact table with its dates; ``is_new`` flags this delivery's rows.
    """
    warehouse = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    transactions_df, catalogue_df = read_sources(spark, data_dir)
    tasks = [lambda: delivery or compute_fingerprint(transactions_df)]
    if not warehouse.has_fact():
        initial_tables = {
            name: read_table(spark, data_dir, name) for name in STAR_TABLES
        }
        tasks.append(partial(warehouse.adopt, initial_tables))
    delivery_name, *_ = run_concurrently(spark, tasks)
    load_result = warehouse.load(transactions_df, catalogue_df, delivery_name)

    first_id = load_result.last_transaction_id - load_result.loaded_rows + 1
    is_new = F.col("transaction_id").between(first_id, load_result.last_transaction_id)
    fact_df = StarSchema(spark, warehouse.folder).flattened(
        "date_dimension", how="left"
    )
    return fact_df.select(
        "transaction_id", is_new.alias("is_new"), *fact_df.columns[1:]
    )


def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the numbered deliveries in ``transaction_deliveries`` in order, each exactly once.

    Returns each delivery's row counts by outcome, the pending backlog after it, and its
    ``arrival_rate``: its row count divided by the seconds since the previous delivery arrived.
    """
    warehouse = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    lines_df = read_table(spark, data_dir, "transaction_deliveries")
    delivery_no = F.col("delivery_no")
    catalogue_df = materialize(
        product_catalogue(read_table(spark, data_dir, "master_data"))
    )
    arrivals_df = materialize(
        lines_df.groupBy(delivery_no).agg(F.max("arrived_at").alias("arrived_at"))
    )
    deliveries_df = arrivals_df.withColumn(
        "delivery", F.concat(F.lit("delivery "), delivery_no)
    )
    for arrival in deliveries_df.orderBy(delivery_no).collect():
        transactions_df = lines_df.filter(delivery_no == arrival.delivery_no).select(
            *TRANSACTIONS.names
        )
        # All deliveries use the same master data, so pending rows only need to be retried once.
        warehouse.load(transactions_df, catalogue_df, arrival.delivery, retry=False)
    warehouse.retry_pending(catalogue_df)

    interval_micros = micros_between(
        F.lag("arrived_at").over(Window.orderBy(delivery_no)), F.col("arrived_at")
    )
    count_columns = [
        f"{status}_rows" for status in ("delivered", "loaded", "rejected", "waiting")
    ]
    arrival_rate = F.when(
        interval_micros > 0, F.col("delivered_rows") * 1e6 / interval_micros
    ).alias("arrival_rate")
    return deliveries_df.join(warehouse.history(), "delivery").select(
        delivery_no, "arrived_at", *count_columns, arrival_rate
    )


def reload_warehouse_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: dt.date | str = "2019-10-01",
    end: dt.date | str = "2019-12-31",
    source: str = LATER_TRANSACTIONS_TABLE,
) -> DataFrame:
    """Reload a period from the corrected table ``source``, accounting for voided and late lines.

    All loaded, pending and rejected rows dated from ``start`` through ``end`` are replaced. Other
    fact rows keep their ids, and only files containing dates in the period are rewritten. If
    ``output_dir`` has no warehouse yet, the uncorrected transactions are loaded into it first.
    Returns the full fact table with its dates.
    """
    warehouse = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    catalogue_df = product_catalogue(read_table(spark, data_dir, "master_data"))
    if not warehouse.has_fact():
        catalogue_df = materialize(catalogue_df)
        warehouse.load(read_table(spark, data_dir, "sales_transactions"), catalogue_df)
    period = Period(as_date(start), as_date(end))
    warehouse.reload(read_table(spark, data_dir, source), catalogue_df, period)
    return StarSchema(spark, warehouse.folder).flattened("date_dimension", how="left")


def retry_pending_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending transactions whose product now appears in the master updates.

    If ``output_dir`` has no warehouse yet, the sources in ``data_dir`` are loaded into it first.
    Returns each previously pending row with its outcome.
    """
    warehouse = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    if not warehouse.has_fact():
        warehouse.load(*read_sources(spark, data_dir), verify=False)
    pending_df = warehouse.read("pending_transactions")
    catalogue_df = build_late_catalogue(read_table(spark, data_dir, "master_updates"))
    warehouse.retry_pending(catalogue_df, verify=False)

    outcome = F.col("outcome")
    return classify_transactions(pending_df, catalogue_df).select(
        "order_id",
        "order_date",
        "product_id",
        "customer_id",
        F.zeroifnull("quantity").alias("quantity"),
        F.when(outcome == OVERFLOW, "rejected").otherwise(outcome).alias("outcome"),
        "store_id",
        "supplier_id",
        "sale",
    )
