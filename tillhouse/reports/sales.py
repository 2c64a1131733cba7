"""General-purpose queries over the sales fact table for ad hoc analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import name_matches
from tillhouse.operators.cube import GROUPING_LEVEL_COL, cube_with_distinct
from tillhouse.schemas import DIMENSIONS, TOTAL
from tillhouse.session import compute_partition_count
from tillhouse.warehouse.star import StarSchema

_CUBE_KEYS = ("store_id", "supplier_id", "gender", "sales_year")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all six dimensions to produce one denormalized table."""
    return StarSchema(spark, data_dir).flattened(*DIMENSIONS)


def slice_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    supplier: str | None = "DJI",
    store: str | None = "Tech Haven",
    product_id: int | None = 101,
    year: int | None = 2019,
    matching: str = "ignore_case",
) -> DataFrame:
    """Return individual sales filtered by supplier name, store name, product and year.

    Pass ``None`` to disable a filter. See ``functions.text.name_matches`` for ``matching`` modes.
    """

    def build_name_filter(column: str, name: str | None) -> Column | None:
        return None if name is None else name_matches(F.col(column), name, matching)

    star = StarSchema(spark, data_dir)
    columns = ("transaction_id", "product_id", "store_id", "supplier_id", "sale")
    product_filter = None if product_id is None else F.col("product_id") == product_id
    if year is None:
        sales = star.sales(*columns, where=product_filter)
    else:
        sales = star.sales_of_year(year, *columns, where=product_filter)
    sales = star.join(
        sales, "supplier_dimension", build_name_filter("supplier_name", supplier)
    )
    sales = star.join(sales, "store_dimension", build_name_filter("store_name", store))
    return star.join(sales, "product_dimension", product_filter).select(
        "transaction_id",
        "order_date",
        "product_id",
        "product_name",
        "store_id",
        "store_name",
        "supplier_id",
        "supplier_name",
        "sale",
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of line count, order count and sales by store, supplier, gender and year.

    ``grouping_level`` is a bitmask with 8, 4, 2 and 1 set when the respective key is rolled up. It
    distinguishes subtotals from groups with a null key.
    """
    star = StarSchema(spark, data_dir)
    sales = star.fact(
        "date_id", "order_id", "customer_id", "store_id", "supplier_id", "sale"
    )
    num_partitions = compute_partition_count(spark, sales.count())
    for dimension in ("date_dimension", "customer_dimension"):
        sales = star.join(sales, dimension, how="left", partitions=num_partitions)
    # Summing integer cents is several times faster than summing wide decimals, and equally exact.
    cents = F.zeroifnull((F.col("sale") * 100).cast("long"))
    measures = {"line_count": F.lit(1), "cents": cents}
    cube_input = sales.withColumns({"sales_year": F.year("order_date"), **measures})
    cube = cube_with_distinct(
        cube_input,
        _CUBE_KEYS,
        list(measures),
        "order_id",
        "order_count",
        skew_of=star.fact("order_id"),
    )
    total_sales = (F.col("cents") * Decimal("0.01")).cast(TOTAL).alias("total_sales")
    return cube.select(
        GROUPING_LEVEL_COL, *_CUBE_KEYS, "line_count", "order_count", total_sales
    )
