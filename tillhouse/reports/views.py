"""The warehouse's two named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.tables import read_table, table_location

# Pre-aggregate the fact table by its join keys to avoid skew from hot keys.
VIEWS = {
    "storeanalysis_vw": """
        SELECT store_id, product_id, store_total
        FROM (
            SELECT store_id, product_id, SUM(sale) AS store_total
            FROM {sales_fact}
            GROUP BY store_id, product_id
        ) AS totals
        JOIN {store_dimension} AS stores USING (store_id)
        JOIN {product_dimension} AS products USING (product_id)
    """,
    "supplier_performance_vw": """
        SELECT
            supplier_id,
            supplier_name,
            YEAR(order_date) AS sales_year,
            MONTH(order_date) AS sales_month,
            CAST(SUM(daily_sales) AS DECIMAL(20, 2)) AS monthly_sales
        FROM (
            SELECT supplier_id, date_id, SUM(sale) AS daily_sales
            FROM {sales_fact}
            GROUP BY supplier_id, date_id
        ) AS totals
        JOIN {date_dimension} AS days USING (date_id)
        JOIN {supplier_dimension} AS suppliers USING (supplier_id)
        GROUP BY ALL
    """,
}


def store_analysis_view(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Create ``storeanalysis_vw`` (all-time sales by store and product) and return its rows."""
    return define_view(spark, data_dir, "storeanalysis_vw", namespace)


def supplier_performance_view(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Create ``supplier_performance_vw`` (sales by supplier and month) and return its rows."""
    return define_view(spark, data_dir, "supplier_performance_vw", namespace)


def define_view(
    spark: SparkSession, data_dir: str, view_name: str, namespace: str | None = None
) -> DataFrame:
    """Create a temporary view, or a permanent view in the catalog database ``namespace`` if given.

    The view references its tables by path, so Spark re-lists their files on every query. Data from
    later loads is therefore visible, unlike in a view created from a DataFrame.
    """

    def build_table_reference(table: str) -> str:
        path = table_location(spark, data_dir, table).uri()
        return f"parquet.`{path.replace('`', '``')}`"

    query = VIEWS[view_name].format(
        **{table: build_table_reference(table) for table in _get_view_tables(view_name)}
    )
    identifier, view_type = (
        (f"{namespace}.{view_name}", "VIEW")
        if namespace
        else (view_name, "TEMPORARY VIEW")
    )
    spark.sql(f"CREATE OR REPLACE {view_type} {identifier} AS {query}")
    return spark.table(identifier)


def query_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    """Run a view's query against the current data without creating the view."""
    tables = {
        table: read_table(spark, data_dir, table)
        for table in _get_view_tables(view_name)
    }
    return spark.sql(VIEWS[view_name], **tables)


def _get_view_tables(view_name: str) -> list[str]:
    return [table for table in STAR_TABLES if f"{{{table}}}" in VIEWS[view_name]]
