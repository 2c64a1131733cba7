"""Test the approximate reports against exact results."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    sort_rows,
    run_duckdb_query,
    collect_sorted_rows,
    get_sample_data_dir,
    write_tables,
)
from tillhouse.reports import estimates
from tillhouse.reports.baskets import product_importance


@pytest.fixture(scope="module", params=["sample", "awkward", "crowded"])
def data_dir(request, tmp_path_factory, awkward_dir):
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    if request.param == "awkward":
        return awkward_dir
    # Use groups large enough that the sketches are no longer exact.
    randrange = random.Random(6).randrange
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        date_dimension=[
            (n, dt.date(2018, 12, 1) + dt.timedelta(6 * n)) for n in range(10)
        ],
        sales_fact=[
            (n, n % 10, n, randrange(90_000), 1, 1, 1, Decimal(randrange(10**6)))
            for n in range(150_000)
        ],
    )


def assert_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_value) in zip(estimated, exact):
        assert abs(estimate - exact_value) <= max(0.05 * exact_value, 1)


def test_estimates_supplier_customers_from_persisted_sketches(spark, data_dir, out):
    rows = collect_sorted_rows(
        estimates.approx_supplier_customers(spark, data_dir, out)
    )
    exact = sort_rows(run_duckdb_query(data_dir, "exact_supplier_customers").fetchall())
    assert_close(rows, exact)
    sketches_df = spark.read.parquet(f"{out}/supplier_customer_sketches.parquet")
    assert sketches_df.selectExpr("max(length(customers))").first()[0] < 17_000
    assert_close(
        collect_sorted_rows(estimates.combine_customer_sketches(sketches_df)), exact
    )


def test_active_customers(spark, data_dir):
    exact = sort_rows(run_duckdb_query(data_dir, "exact_active_customers").fetchall())
    assert_close(
        collect_sorted_rows(estimates.approx_active_customers(spark, data_dir)), exact
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT store_id, year(order_date), list(sale ORDER BY sale)
             FROM sales_fact JOIN date_dimension USING (date_id)
             WHERE store_id IS NOT NULL AND order_date IS NOT NULL AND sale IS NOT NULL
             GROUP BY ALL ORDER BY ALL"""
    groups = run_duckdb_query(data_dir, sql).fetchall()
    rows = collect_sorted_rows(estimates.approx_sale_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (store, year, len(sales)) for store, year, sales in groups
    ]
    for row, (_, _, sales) in zip(rows, groups):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(sales, value) + 1
            max_rank = bisect_right(sales, value)
            tolerance = 0.002 * len(sales) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sales)
                <= max_rank + tolerance
            )


def test_product_importance_matches_copurchase_pagerank(spark, awkward_dir):
    edges = [
        row[:3] for row in run_duckdb_query(awkward_dir, "product_pairs").fetchall()
    ]
    products = sorted({product for edge in edges for product in edge[:2]})
    weights = np.zeros((len(products), len(products)))
    for src, dst, order_count in edges:
        weights[products.index(src), products.index(dst)] = order_count
    weights += weights.T
    coefficients = np.eye(len(products)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(products), 0.15 / len(products)))

    rows = collect_sorted_rows(product_importance(spark, awkward_dir))
    assert [row[:2] for row in rows] == list(zip(products, (weights > 0).sum(axis=0)))
    assert [row[2] for row in rows] == pytest.approx(exact, rel=0.001)
