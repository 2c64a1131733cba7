"""Supplier aggregates computed directly from a delivery, without scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.dimensions import members
from tillhouse.operators.enrichment import get_loadable_transactions
from tillhouse.operators.integrity import compute_fingerprint
from tillhouse.operators.joins import union_all
from tillhouse.plans.enrichment import read_sources
from tillhouse.reports.suppliers import (
    SUPPLIER_MONTH_SCHEMA,
    rollup_by_supplier,
    supplier_months,
)
from tillhouse.reports.views import query_view
from tillhouse.schemas import COUNT, TOTAL, build_schema
from tillhouse.sources.batch_tables import BatchTable
from tillhouse.sources.scratch import materialize, resolve_output_location
from tillhouse.warehouse.ledger import Ledger

_SUMMARY_SCHEMA = build_schema(
    SUPPLIER_MONTH_SCHEMA, added_rows=COUNT, added_sales=TOTAL, monthly_sales=TOTAL
)


def source_to_supplier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier rollup, with all subtotals, from raw transactions and master data.

    Equivalent to ``supplier_sales_rollup`` after ``load_warehouse``, but needs no warehouse. A
    single scan of the transactions yields both the totals and each supplier's first-seen name.
    """
    daily_sales_df = materialize(
        get_loadable_transactions(*read_sources(spark, data_dir))
        .groupBy("supplier_id", "supplier_name", "order_date")
        .agg(F.min("order_id").alias("order_id"), total("sale").alias("sale"))
    )
    return rollup_by_supplier(
        daily_sales_df, members(daily_sales_df, "supplier_dimension")
    )


def refresh_supplier_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a delivery into the monthly supplier sales summary table, exactly once.

    Only the first run reads the fact table, to initialize the summary. ``added_rows`` and
    ``added_sales`` refer to the most recently merged delivery.
    """
    output = resolve_output_location(spark, output_dir)
    summary_table = BatchTable(output / "supplier_performance.parquet", _SUMMARY_SCHEMA)
    if not summary_table.batches():
        zero_increments = {"added_rows": F.lit(0), "added_sales": F.lit(0)}
        initial_df = query_view(spark, data_dir, "supplier_performance_vw")
        summary_table.start_with(initial_df.withColumns(zero_increments))

    transactions_df, catalogue_df = read_sources(spark, data_dir)
    ledger = Ledger(output / "supplier_performance_loads")
    delivery = delivery or compute_fingerprint(transactions_df)
    if not ledger.find(delivery):
        batch_number = ledger.next_number()
        previous_df = summary_table.read(before=batch_number).drop(
            "added_rows", "added_sales"
        )
        increment_df = supplier_months(
            get_loadable_transactions(transactions_df, catalogue_df)
        ).withColumns(
            {"added_rows": F.col("line_count"), "added_sales": F.col("monthly_sales")}
        )
        merged_df = (
            union_all([previous_df, increment_df])
            .groupBy(*SUPPLIER_MONTH_SCHEMA.names)
            .agg(
                F.zeroifnull(F.sum("added_rows")).alias("added_rows"),
                total("added_sales").alias("added_sales"),
                total("monthly_sales").alias("monthly_sales"),
            )
        )
        summary_table.replace(batch_number, merged_df)
        ledger.commit({"number": batch_number, "delivery": delivery})
    return summary_table.read(before=ledger.next_number())
