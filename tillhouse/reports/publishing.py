"""Publish the nine standard reports in one run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.joins import union_all
from tillhouse.reports import customers, outliers, products, stores, suppliers, views
from tillhouse.schemas import GRAND_TOTAL
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import resolve_output_location
from tillhouse.sources.tables import write_table


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2019,
    supplier: str = "DJI",
    store: str = "Tech Haven",
    product_id: int = 101,
    k: int = 5,
    factor: float = 1.5,
) -> DataFrame:
    """Write each standard report to a directory, overwriting previous output, and create the views.

    Returns a row count and a control total per report, both computed from the written data.
    """
    output_location = resolve_output_location(spark, output_dir)

    def publish(
        report: Callable[..., DataFrame], control_column: str, **report_kwargs
    ) -> DataFrame:
        written_df = write_table(
            output_location, report.__name__, report(spark, data_dir, **report_kwargs)
        )
        return written_df.select(
            F.lit(report.__name__).alias("report_name"),
            F.count("*").alias("row_count"),
            total(control_column, GRAND_TOTAL).alias("control_total"),
        )

    actions = [
        partial(publish, suppliers.supplier_sales_rollup, "total_sales"),
        partial(
            publish,
            suppliers.supplier_product_rollup,
            "total_sales",
            supplier=supplier,
            year=year,
        ),
        partial(publish, products.top_weekend_products, "weekend_sales_count", k=k),
        partial(
            publish, products.product_quarterly_sales, "total_yearly_sales", year=year
        ),
        partial(publish, outliers.sales_outliers, "daily_sale", factor=factor),
        partial(publish, views.store_analysis_view, "store_total"),
        partial(
            publish,
            stores.store_product_monthly_sales,
            "store_product_monthly_sales",
            store=store,
            product_id=product_id,
        ),
        partial(publish, views.supplier_performance_view, "monthly_sales"),
        partial(publish, customers.top_customers, "total_sales", year=year, k=k),
    ]
    return union_all(run_concurrently(spark, actions))
