"""Derive dimension members from loaded rows. Dimensions are insert-only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.text import cut_to_fit
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.schemas import DIMENSIONS, MASTER_DATA, key_column

# Dimensions derived from order lines. The date dimension is generated instead.
NON_DATE_DIMENSIONS = tuple(name for name in DIMENSIONS if name != "date_dimension")

# The subset whose attributes come from the catalogue: products, stores and suppliers.
CATALOGUE_DIMENSIONS = tuple(
    name for name in NON_DATE_DIMENSIONS if key_column(name) in MASTER_DATA.names
)

_SALE_SORT_COLUMNS = ("order_date", "order_id")

# Selecting the first row per key requires a sort, which some dimensions can skip or reduce. Orders
# have no attributes and each product has one catalogue row, so their rows never conflict. Stores
# and suppliers have low cardinality, so a hash aggregation by day leaves few rows to sort.
_CONFLICT_FREE_DIMENSIONS = ("order_dimension", "product_dimension")
_LOW_CARDINALITY_DIMENSIONS = ("store_dimension", "supplier_dimension")


def members(loaded_df: DataFrame, dimension: str) -> DataFrame:
    """Return one ``dimension`` row per distinct non-null key in the loaded rows.

    Sources can disagree on a member's attributes. All attributes come from its first row by order
    date and order id, so the result doesn't depend on input order or partitioning.
    """
    key, *attributes = DIMENSIONS[dimension].names
    output_cols = [key, *map(cut_to_fit, attributes)]
    df = loaded_df.filter(all_not_null(key))
    if dimension in _CONFLICT_FREE_DIMENSIONS:
        return df.select(*output_cols).distinct()
    if dimension in _LOW_CARDINALITY_DIMENSIONS:
        df = df.groupBy(key, "order_date", *attributes).agg(
            F.min("order_id").alias("order_id")
        )
    sort_cols = [*_SALE_SORT_COLUMNS, *attributes]
    return first_per_key(df.select(key, *sort_cols), key, sort_cols).select(
        *output_cols
    )


def get_first_sale_per_product(
    loaded_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Return each loaded product's catalogue row, with the date and order id of its first sale.

    A product has one store and one supplier, so a store's or supplier's first sale is also the
    first sale of one of its products. For ``CATALOGUE_DIMENSIONS``, ``members`` therefore returns
    the same result for these rows as for the full load.
    """
    first_sales_df = first_per_key(
        loaded_df.select("product_id", *_SALE_SORT_COLUMNS),
        "product_id",
        _SALE_SORT_COLUMNS,
    )
    return first_sales_df.join(catalogue_df, "product_id")


def new_members(
    loaded_df: DataFrame, dimension: str, existing_df: DataFrame
) -> DataFrame:
    """Return the ``members`` of the loaded rows that are not yet in the existing dimension."""
    return anti_join(
        members(loaded_df, dimension), existing_df, DIMENSIONS[dimension].names[:1]
    )
