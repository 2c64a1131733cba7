"""Enrich order lines with master data, in both batch and streaming jobs.

``catalogue_df`` is always a table with one row per product and a parsed price, as returned by
``product_catalogue``. Streaming jobs pass their own ``join``; see ``StreamJob.join_from``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.money import fits_fact_decimal, sale_amount
from tillhouse.operators.joins import lookup

# A many-to-one join. Arguments: left DataFrame, lookup table, join key and join type.
JoinFunction = Callable[[DataFrame, DataFrame, str, str], DataFrame]

# Load outcomes for an order line, in order of precedence.
NO_PRODUCT = "no_product"
BAD_DATE = "bad_date"
PENDING = "pending"
OVERFLOW = "overflow"
LOADED = "loaded"
REJECTED_OUTCOMES = (NO_PRODUCT, BAD_DATE, OVERFLOW)


def with_sale(
    lines_df: DataFrame,
    catalogue_df: DataFrame,
    how: str = "inner",
    join: JoinFunction = lookup,
) -> DataFrame:
    """Add the catalogue columns and ``sale`` to order lines with a product id and a quantity."""
    joined_df = join(lines_df, catalogue_df, "product_id", how)
    attributes = [column for column in catalogue_df.columns if column != "product_id"]
    sale = sale_amount(F.col("quantity"), F.col("product_price"))
    return joined_df.select(*lines_df.columns, *attributes, sale.alias("sale"))


def enrich(
    transactions_df: DataFrame, catalogue_df: DataFrame, join: JoinFunction = lookup
) -> DataFrame:
    """Inner join transactions to the catalogue, adding product, price, supplier, store and sale.

    Also parses the order date (null if invalid) and replaces a null quantity with 0.
    """
    cleaned_cols = {
        "order_date": parse_date(F.col("order_date")),
        "quantity": F.zeroifnull("quantity"),
    }
    return with_sale(transactions_df, catalogue_df, join=join).withColumns(cleaned_cols)


def get_loadable_transactions(
    transactions_df: DataFrame, catalogue_df: DataFrame, join: JoinFunction = lookup
) -> DataFrame:
    """Return enriched rows with a valid date and a sale that fits the fact table's decimal type."""
    enriched_df = enrich(transactions_df, catalogue_df, join)
    return enriched_df.filter(
        F.col("order_date").isNotNull() & fits_fact_decimal(F.col("sale"))
    )


def get_unmatched_lines(lines_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return the order lines, unchanged, whose product has no match in ``master_df``."""
    product_ids_df = master_df.select("product_id").distinct()
    return lookup(lines_df, product_ids_df, "product_id", "left_anti").select(
        *lines_df.columns
    )


def classify_transactions(
    transactions_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Left join transactions to the catalogue and assign each a load ``outcome``.

    No rows are dropped. The quantity is unchanged, and the raw date is preserved in ``date_text``.
    """
    raw_date = F.col("order_date")
    outcome = (
        F.when(F.col("product_id").isNull(), NO_PRODUCT)
        .when(F.col("order_date").isNull(), BAD_DATE)
        .when(F.col("product_price").isNull(), PENDING)
        .when(~fits_fact_decimal(F.col("sale")), OVERFLOW)
        .otherwise(LOADED)
    )
    return (
        with_sale(transactions_df, catalogue_df, "left")
        .withColumns({"date_text": raw_date, "order_date": parse_date(raw_date)})
        .withColumn("outcome", outcome)
    )
