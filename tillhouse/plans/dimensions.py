"""Jobs that maintain individual dimensions outside a full load.

Each job initializes its output table from the stored dimension, which is never modified, and then
only inserts missing members. Inserts are recorded in the output directory's ledger like any other
load, so these jobs can be interleaved with loads on the same warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_date
from tillhouse.operators import calendar
from tillhouse.operators.dimensions import new_members
from tillhouse.operators.enrichment import get_loadable_transactions
from tillhouse.operators.joins import union_all
from tillhouse.plans.enrichment import clean_order_dates, read_sources
from tillhouse.schemas import CALENDAR
from tillhouse.sources.batch_tables import BATCH_COL, INITIAL_BATCH
from tillhouse.sources.scratch import resolve_output_location
from tillhouse.sources.tables import read_table
from tillhouse.warehouse.loader import Warehouse


def merge_order_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a load's new orders into the order dimension."""
    return _merge_dimension_members(spark, data_dir, output_dir, "order_dimension")[0]


def merge_customer_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a load's new customers into the customer dimension, one version per customer."""
    return _merge_dimension_members(spark, data_dir, output_dir, "customer_dimension")[
        0
    ]


def merge_product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a load's new products and their prices into the product dimension."""
    return _merge_dimension_members(spark, data_dir, output_dir, "product_dimension")[0]


def merge_store_supplier_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a load's new stores and suppliers into their dimensions, one name per id."""
    entities = ("store", "supplier")
    merged_dfs = _merge_dimension_members(
        spark, data_dir, output_dir, *[f"{entity}_dimension" for entity in entities]
    )
    return union_all(
        dimension_df.select(
            F.lit(entity).alias("dimension_name"),
            F.col(f"{entity}_id").alias("member_id"),
            F.col(f"{entity}_name").alias("member_name"),
            "is_new",
        )
        for entity, dimension_df in zip(entities, merged_dfs)
    )


def generate_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: dt.date | str = "2019-01-01",
    end: dt.date | str = "2019-12-31",
) -> DataFrame:
    """Populate the date dimension for a date range and return those dates with their attributes."""
    start, end = as_date(start), as_date(end)
    merged_df = _merge_date_dimension(
        spark, data_dir, output_dir, calendar.generate_date_range(spark, start, end)
    )
    dates_df = calendar.get_date_ids(
        merged_df.filter(F.col("order_date").between(str(start), str(end)))
    )
    return calendar.with_date_attributes(dates_df).select(
        "dates", "date_id", *CALENDAR.names[3:]
    )


def extend_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover the years of incoming orders and return the new rows."""
    dates_df = calendar.expand_to_full_years(clean_order_dates(spark, data_dir))
    inserted_df = _merge_date_dimension(spark, data_dir, output_dir, dates_df).filter(
        "is_new"
    )
    return inserted_df.select(
        "order_date",
        "date_id",
        "year",
        "month",
        "day_of_month",
        "day_of_year",
        "day_of_week",
    )


def _merge_dimension_members(
    spark: SparkSession, data_dir: str, output_dir: str | None, *dimensions: str
) -> list[DataFrame]:
    initial_tables = {name: read_table(spark, data_dir, name) for name in dimensions}
    warehouse = _initialize_warehouse(spark, output_dir, initial_tables)
    loadable_df = get_loadable_transactions(*read_sources(spark, data_dir))
    warehouse.add_members(
        {
            name: new_members(loadable_df, name, warehouse.read(name))
            for name in initial_tables
        }
    )
    return [_read_merged_dimension(warehouse, name) for name in dimensions]


def _merge_date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dates_df: DataFrame
) -> DataFrame:
    initial_df = calendar.with_date_attributes(
        read_table(spark, data_dir, "date_dimension")
    )
    warehouse = _initialize_warehouse(spark, output_dir, {"date_dimension": initial_df})
    current_df = warehouse.read("date_dimension")
    fact_df = warehouse.read("sales_fact") if warehouse.has_fact() else None
    id_base = calendar.free_id_base(current_df, fact_df)
    warehouse.add_members(
        {
            "date_dimension": calendar.build_missing_calendar_rows(
                dates_df, current_df, id_base
            )
        },
        id_base,
    )
    return _read_merged_dimension(warehouse, "date_dimension")


def _initialize_warehouse(
    spark: SparkSession, output_dir: str | None, initial_tables: dict[str, DataFrame]
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    warehouse.recover()
    for name, df in initial_tables.items():
        warehouse.tables[name].start_with(df)
    return warehouse


def _read_merged_dimension(warehouse: Warehouse, dimension: str) -> DataFrame:
    """Read a dimension, with ``is_new`` flagging rows inserted after the initial batch."""
    table = warehouse.tables[dimension]
    merged_df = table.read_batches(table.batches())
    return merged_df.withColumn("is_new", F.col(BATCH_COL) != INITIAL_BATCH).drop(
        BATCH_COL
    )
