"""Product master data: deduplication, price history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_to_zero, parse_price, parse_price_or_zero
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ordered import with_window_columns, partition_by_range
from tillhouse.operators.ranking import (
    first_per_key,
    last_per_key,
    nulls_last,
    top_per_key,
)
from tillhouse.schemas import MASTER_DATA, MONEY

# Master data has no inherent row order. These columns break ties between rows of the same product.
MASTER_SORT_COLUMNS = (
    "store_id",
    "supplier_id",
    "product_name",
    "product_price",
    "supplier_name",
    "store_name",
)
UPDATE_SORT_COLUMNS = ("received_at", "update_id")


def drop_null_product_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id``."""
    return df.filter(F.col("product_id").isNotNull())


def deduplicate_master(master_df: DataFrame) -> DataFrame:
    """Deduplicate master data to one unmodified row per product, preventing join fan-out."""
    return first_per_key(
        drop_null_product_ids(master_df), "product_id", MASTER_SORT_COLUMNS
    )


def get_earliest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each product's earliest update."""
    return first_per_key(
        drop_null_product_ids(updates_df), "product_id", UPDATE_SORT_COLUMNS
    )


def get_latest_versions(*version_dfs: DataFrame) -> DataFrame:
    """Return each product's latest row. Rows without an ``update_id`` sort before any update."""
    df = drop_null_product_ids(union_all(version_dfs)).withColumn(
        "_updated", F.col("update_id").isNotNull()
    )
    return last_per_key(df, "product_id", ["_updated", *UPDATE_SORT_COLUMNS]).drop(
        "_updated"
    )


def with_parsed_price(df: DataFrame) -> DataFrame:
    """Parse the ``product_price`` string as a decimal, defaulting to 0.00 if it is invalid."""
    return df.withColumn("product_price", parse_price_or_zero(F.col("product_price")))


def with_validated_price(df: DataFrame) -> DataFrame:
    """Like ``with_parsed_price``, but add the raw ``price_text`` and a ``price_valid`` flag."""
    price = F.col("product_price")
    parsed_df = df.withColumns(
        {"price_text": price, "product_price": parse_price(price)}
    )
    return parsed_df.withColumns(
        {
            "product_price": coalesce_to_zero(price, MONEY),
            "price_valid": price.isNotNull(),
        }
    )


def product_catalogue(master_df: DataFrame) -> DataFrame:
    """Build the lookup table for order line enrichment: one row per product, with parsed prices."""
    return with_parsed_price(deduplicate_master(master_df))


def build_late_catalogue(updates_df: DataFrame) -> DataFrame:
    """Build the catalogue for pending order lines from each product's earliest update."""
    return with_parsed_price(get_earliest_updates(updates_df)).select(
        *MASTER_DATA.names
    )


def lookup_master_rows(
    master_df: DataFrame, requests_df: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` master rows for each requested product, with ``match_rank``."""
    matched_df = lookup(
        master_df,
        requests_df.select("product_id").distinct(),
        "product_id",
        "left_semi",
    )
    return top_per_key(
        matched_df, ["product_id"], nulls_last(MASTER_SORT_COLUMNS), limit, "match_rank"
    )


def build_price_versions(master_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return every price that took effect, with its ``received_at`` and ``update_id``.

    Both are null for the initial price from master data. If a product has several updates with the
    same timestamp, only the one with the highest id applies. This also deduplicates resent updates.
    """
    initial_prices_df = product_catalogue(master_df).select(
        "product_id", "product_price"
    )
    price_updates_df = (
        with_parsed_price(drop_null_product_ids(updates_df))
        .groupBy("product_id", "received_at")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("product_price", "update_id").alias("product_price"),
        )
    )
    return union_all([price_updates_df, initial_prices_df])


def build_price_periods(versions_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods from the output of ``build_price_versions``.

    Consecutive versions with the same price are merged, and periods are numbered per product.
    """
    price = F.col("product_price")
    timeline_df = partition_by_range(
        versions_df.drop("update_id"), ["product_id", "received_at"]
    )
    lagged_df = with_window_columns(
        timeline_df, "product_id", previous={"_price_before": price}
    )
    periods_df = with_window_columns(
        lagged_df.filter(~price.eqNullSafe(F.col("_price_before"))),
        "product_id",
        sums={"version_no": F.lit(1)},
        following={"valid_to": F.col("received_at")},
    )
    return periods_df.select(
        "product_id",
        F.col("version_no").cast("int"),
        "product_price",
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )


def with_price_as_of(
    lines_df: DataFrame, versions_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the ``product_price`` and ``update_id`` in effect at each order line's ``timestamp_col``.

    This as-of join unions the lines with the output of ``build_price_versions``, sorts by product
    and time, and forward-fills the latest version. It avoids joining each line to every version of
    its product. A line with a null timestamp sorts right after master data, so it gets that price.
    """
    timeline_df = union_all(
        [
            lines_df.withColumns(
                {"_at": F.col(timestamp_col), "_is_line": F.lit(True)}
            ),
            versions_df.select(
                "product_id",
                F.col("received_at").alias("_at"),
                F.lit(False).alias("_is_line"),
                F.col("update_id").alias("_update_id"),
                F.col("product_price").alias("_price"),
            ),
        ]
    )
    filled_df = with_window_columns(
        partition_by_range(
            timeline_df, ["product_id", "_at", "_is_line", F.hash(*lines_df.columns)]
        ),
        "product_id",
        previous={"update_id": F.col("_update_id"), "product_price": F.col("_price")},
    )
    return filled_df.filter("_is_line").select(
        *lines_df.columns, "update_id", "product_price"
    )
