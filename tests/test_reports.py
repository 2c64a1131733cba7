"""Test the standard reports' values, ordering, parameters and query plans on a fresh warehouse."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from tests import shop
from tests.support import (
    write_landing_files,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    write_tables,
)
from tillhouse.plans.loads import load_warehouse
from tillhouse.plans.summaries import source_to_supplier_rollup
from tillhouse.reports import (
    customers,
    outliers,
    products,
    sales,
    stores,
    suppliers,
    views,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reports")
    write_tables(
        base_dir / "in", sales_transactions=shop.TRANSACTIONS, master_data=shop.MASTER
    )
    load_warehouse(spark, base_dir / "in", base_dir / "out")
    return str(base_dir / "out")


def collect_rows(report_df) -> list[tuple]:
    return [tuple(row) for row in report_df.collect()]


def test_supplier_rollup_matches_between_warehouse_and_sources(
    spark, warehouse, shop_dir
):
    rows = collect_sorted_rows(suppliers.supplier_sales_rollup(spark, warehouse))
    assert len(rows) == 18 and rows[0] == (None, None, None, None, None, 1102)
    assert collect_sorted_rows(source_to_supplier_rollup(spark, shop_dir)) == rows


def test_supplier_product_rollup_lists_subtotals_before_months(spark, warehouse):
    report_df = suppliers.supplier_product_rollup(spark, warehouse).drop("product_name")
    assert collect_rows(report_df) == [
        *[(101, None, 900), (101, None, 900), (101, 1, 200), (101, 4, 700)],
        *[(102, None, 50.5), (102, None, 50.5), (102, 7, 50.5)],
    ]
    assert suppliers.supplier_product_rollup(spark, warehouse, supplier="dji").isEmpty()
    assert suppliers.supplier_product_rollup(spark, warehouse, year=1999).isEmpty()


def test_weekend_products_count_lines_not_units(spark, warehouse):
    assert collect_rows(products.top_weekend_products(spark, warehouse)) == [
        (101, "Drone", 3)
    ]


def test_quarters_without_sales_are_zero(spark, warehouse):
    assert collect_rows(products.product_quarterly_sales(spark, warehouse)) == [
        (101, "Drone", 200, 700, 0, 0, 900),
        (102, "Gimbal", 0, 0, 50.5, 0, 50.5),
        (103, "Laptop", 0, 0, 0, 0, 0),
    ]


def test_sale_exactly_at_threshold_is_not_an_outlier(spark, warehouse):
    drone = (101, "Drone", dt.date(2019, 4, 7), 700, 300)
    gimbal = (102, "Gimbal", dt.date(2020, 7, 1), 151.5, 101)
    assert collect_rows(outliers.sales_outliers(spark, warehouse)) == [drone]
    assert collect_rows(outliers.sales_outliers(spark, warehouse, factor=1.499)) == [
        drone,
        gimbal,
    ]


def test_monthly_sales_aggregate_same_month_across_years(spark, warehouse):
    report = stores.store_product_monthly_sales
    assert collect_rows(report(spark, warehouse)) == [
        (1, 101, 1, 200),
        (1, 101, 4, 700),
    ]
    multi_year_df = report(
        spark, warehouse, store="OUTLET", product_id=102, matching="ignore_case"
    )
    assert collect_rows(multi_year_df) == [(2, 102, 7, 202)]


def test_top_customers_rank_by_spend(spark, warehouse):
    expected = [(2, "Customer B", 1, 700), (1, "Customer A", 3, 250.5)]
    assert collect_rows(customers.top_customers(spark, warehouse)) == expected
    assert collect_rows(customers.top_customers(spark, warehouse, k=1)) == expected[:1]


def test_each_slice_filter_can_be_disabled(spark, warehouse):
    assert sales.slice_sales(spark, warehouse, supplier="dji").count() == 3
    assert sales.slice_sales(spark, warehouse, store=None, product_id=None).count() == 4
    no_filters = dict.fromkeys(["supplier", "store", "product_id", "year"])
    assert sales.slice_sales(spark, warehouse, **no_filters).count() == 6


@pytest.mark.parametrize("namespace", [None, "default"])
def test_views_include_rows_loaded_after_creation(spark, tmp_path, namespace):
    warehouse_dir = tmp_path / "ware house"
    write_landing_files(
        warehouse_dir, "sales_fact", [(1, 1, 1, 1, 1, 1, 1, Decimal(10))]
    )
    data_dir = write_tables(
        warehouse_dir,
        date_dimension=[(1, dt.date(2019, 1, 1))],
        product_dimension=[(1, "Drone", None)],
        store_dimension=[(1, "Outlet")],
        supplier_dimension=[(1, "Acme")],
    )
    views.store_analysis_view(spark, data_dir, namespace=namespace).collect()
    views.supplier_performance_view(spark, data_dir, namespace=namespace).collect()
    write_landing_files(
        warehouse_dir, "sales_fact", [(2, 1, 1, 1, 1, 1, 1, Decimal(5))]
    )
    for view in ("STOREANALYSIS_VW", "SUPPLIER_PERFORMANCE_VW"):
        qualified_name = f"{namespace}.{view}" if namespace else view
        assert spark.sql(f"SELECT * FROM {qualified_name}").first()[-1] == 15


def get_fact_scan(report_df) -> str:
    (scan,) = [
        line
        for line in get_physical_plan(report_df).splitlines()
        if re.search(r"FileScan.*sale#", line)
    ]
    return scan


def test_year_and_product_filters_are_pushed_down_to_fact_scan(spark):
    data_dir = get_sample_data_dir("sf0.001")
    quarterly_scan = get_fact_scan(products.product_quarterly_sales(spark, data_dir))
    assert "GreaterThanOrEqual(date_id," in quarterly_scan
    assert (
        "struct<date_id:bigint,product_id:bigint,sale:decimal(10,2)>" in quarterly_scan
    )
    monthly_scan = get_fact_scan(stores.store_product_monthly_sales(spark, data_dir))
    assert "EqualTo(product_id,101)" in monthly_scan


@pytest.mark.parametrize(
    "report", [outliers.sales_outliers, outliers.product_average_sale]
)
def test_product_averages_avoid_window_functions(spark, report):
    assert "Window" not in get_physical_plan(
        report(spark, get_sample_data_dir("sf0.001"))
    )
