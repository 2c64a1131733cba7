"""Individual load steps as standalone jobs, for inspecting a delivery before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import ORDER_DATE_FORMATS, parse_date, sales_periods
from tillhouse.operators.enrichment import enrich, get_unmatched_lines
from tillhouse.operators.master import (
    lookup_master_rows,
    with_validated_price,
    product_catalogue,
)
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.ranking import nulls_last, top_rows
from tillhouse.schemas import MASTER_DATA, TRANSACTIONS
from tillhouse.sources.tables import read_table

_PREVIEW_SORT_COLUMNS = (
    "order_date",
    "order_id",
    "product_id",
    "customer_id",
    "quantity",
    "customer_name",
    "gender",
)


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the two inputs of every load: the transactions and the product catalogue."""
    master_df = read_table(spark, data_dir, "master_data")
    return read_table(spark, data_dir, "sales_transactions"), product_catalogue(
        master_df
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each master row's price string into a decimal and flag unparseable prices."""
    cleaned_df = with_validated_price(read_table(spark, data_dir, "master_data"))
    return cleaned_df.select(
        "product_id", "store_id", "price_text", "product_price", "price_valid"
    )


def clean_order_dates(
    spark: SparkSession, data_dir: str, *, formats: Sequence[str] = ORDER_DATE_FORMATS
) -> DataFrame:
    """Parse each transaction's date string and derive its year, quarter, month and weekday."""
    order_date = F.col("order_date")
    parsed_df = read_table(spark, data_dir, "sales_transactions").select(
        "order_id",
        "product_id",
        order_date.alias("date_text"),
        parse_date(order_date, formats).alias("order_date"),
    )
    return parsed_df.withColumns(
        {**sales_periods(order_date), "weekday_number": F.dayofweek(order_date)}
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with product, price, supplier and store, and compute the sale amount."""
    return enrich(*read_sources(spark, data_dir))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that can't be enriched because their product is not in master data."""
    transactions_df = read_table(spark, data_dir, "sales_transactions")
    return get_unmatched_lines(
        transactions_df, read_table(spark, data_dir, "master_data")
    )


def lookup_master_data(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` master rows for each product referenced by the transactions."""
    master_df = read_table(spark, data_dir, "master_data")
    matched_df = lookup_master_rows(
        master_df, read_table(spark, data_dir, "sales_transactions"), limit
    )
    return matched_df.select("product_id", "match_rank", *MASTER_DATA.names[1:])


def preview_enriched(
    spark: SparkSession, data_dir: str, *, rows: int = 50
) -> DataFrame:
    """Return the earliest enriched transactions for spot-checking a load."""
    enriched_df = enrich_transactions(spark, data_dir)
    preview_df = top_rows(
        enriched_df, nulls_last(_PREVIEW_SORT_COLUMNS), rows, "row_no"
    )
    return preview_df.select("row_no", *_PREVIEW_SORT_COLUMNS, "product_price", "sale")


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the transactions reproducibly and without gaps, after the fact's highest id."""
    max_id = (
        read_table(spark, data_dir, "sales_fact")
        .agg(F.max("transaction_id"))
        .first()[0]
    )
    transactions_df = read_table(spark, data_dir, "sales_transactions")
    order_by = nulls_last(TRANSACTIONS.names)
    return number_rows(transactions_df, order_by, "transaction_id", after=max_id or 0)
