"""Tests for the machine learning jobs, evaluated on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    run_duckdb_query,
    collect_sorted_rows,
    get_sample_data_dir,
    write_tables,
)
from tillhouse.models.forecast import store_sales_forecast
from tillhouse.models.prices import estimate_missing_prices
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.repeat_purchases import repeat_purchase_scores
from tillhouse.models.segments import customer_segments

SALES_WITH_DATES = "sales_fact JOIN date_dimension USING (date_id)"


def purchases(data_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"""SELECT customer_id, list(DISTINCT product_id) FROM {SALES_WITH_DATES}
              WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {condition} GROUP BY 1"""
    return {
        customer: set(products)
        for customer, products in run_duckdb_query(data_dir, sql).fetchall()
    }


def write_tables_before_date(cutoff: str, data_dir: str, output_dir) -> str:
    holdout_dates_sql = (
        f"SELECT date_id FROM date_dimension WHERE order_date >= '{cutoff}'"
    )
    queries = {
        "sales_fact": f"SELECT * FROM sales_fact WHERE date_id NOT IN ({holdout_dates_sql})",
        "date_dimension": "SELECT * FROM date_dimension",
        "store_dimension": "SELECT * FROM store_dimension",
    }
    return write_tables(
        output_dir,
        **{
            name: run_duckdb_query(data_dir, sql).fetchall()
            for name, sql in queries.items()
        },
    )


def checked_segments(spark, data_dir: str) -> list[tuple]:
    rows = collect_sorted_rows(customer_segments(spark, data_dir))
    rfm_scores = run_duckdb_query(data_dir, "customer_rfm_scores").fetchall()
    assert [row[:4] for row in rows] == sorted(row[:4] for row in rfm_scores)
    assert {row[4] for row in rows} <= set(range(5))
    return rows


def checked_recommendations(spark, data_dir: str) -> dict[int, tuple]:
    train_purchases = purchases(data_dir, "order_date < '2019-10-01'")
    catalogue = set().union(*train_purchases.values())
    entries_by_customer = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        entries_by_customer[customer].append(recommendation)
    assert entries_by_customer.keys() == {
        customer
        for customer in train_purchases
        if train_purchases[customer] != catalogue
    }
    recommended = {}
    for customer, entries in entries_by_customer.items():
        ranks, recommended[customer], scores = zip(*entries)
        candidates = catalogue - train_purchases[customer]
        assert ranks == tuple(range(1, min(len(candidates), 10) + 1))
        assert len(candidates.intersection(recommended[customer])) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True) and math.isfinite(scores[0])
    return recommended


def checked_forecast(spark, data_dir: str) -> list[tuple]:
    """Validate forecast rows and return baseline, forecast and actual sales per store and day."""
    sql = f"SELECT store_id, order_date, coalesce(sum(sale), 0)::DOUBLE FROM {SALES_WITH_DATES} GROUP BY ALL"
    actual_sales = defaultdict(
        float, {row[:2]: row[2] for row in run_duckdb_query(data_dir, sql).fetchall()}
    )
    stores = [
        store
        for (store, _) in run_duckdb_query(data_dir, "FROM store_dimension").fetchall()
    ]
    start = dt.date(2019, 12, 1)
    means = {
        s: sum(actual_sales[s, start - dt.timedelta(n)] for n in range(1, 366)) / 365
        for s in stores
    }

    rows = collect_sorted_rows(store_sales_forecast(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (store, start + dt.timedelta(n)) for store in stores for n in range(31)
    )
    assert [row[2] for row in rows] == pytest.approx([means[row[0]] for row in rows])
    return [(*row[2:], actual_sales[row[:2]]) for row in rows]


def checked_scores(spark, data_dir: str) -> list[tuple]:
    """Validate scores and return each customer's repeat-purchase probability and actual outcome."""
    sql = f"""
        SELECT customer_id, DATE '2019-10-01' - max(order_date) FILTER (earlier) AS recency_days,
               count(DISTINCT order_id) FILTER (earlier), bool_or(NOT earlier)
        FROM (SELECT *, order_date < '2019-10-01' AS earlier FROM {SALES_WITH_DATES})
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency_days IS NOT NULL ORDER BY 1"""
    ground_truth = run_duckdb_query(data_dir, sql).fetchall()
    rows = collect_sorted_rows(repeat_purchase_scores(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in ground_truth]
    assert all(0 <= row[3] <= 1 for row in rows)
    return [(row[3], truth_row[3]) for row, truth_row in zip(rows, ground_truth)]


def checked_prices(spark, data_dir: str) -> list[tuple]:
    rows = collect_sorted_rows(estimate_missing_prices(spark, data_dir))
    catalogue = sorted(run_duckdb_query(data_dir, "product_catalogue").fetchall())
    assert [row[:2] for row in rows] == [
        (p[0], p[2] if p[2] > 0 else None) for p in catalogue
    ]
    return rows


@pytest.mark.parametrize(
    "checked",
    [
        checked_segments,
        checked_recommendations,
        checked_forecast,
        checked_scores,
        checked_prices,
    ],
)
def test_model_invariants_hold_on_edge_case_tables(spark, awkward_dir, checked):
    assert checked(spark, awkward_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_spend(spark, scale):
    rows = checked_segments(spark, get_sample_data_dir(scale))
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.4 * (features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_recommendations_outperform_popularity_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    train_purchases = purchases(data_dir, "order_date < '2019-10-01'")
    holdout_purchases = purchases(data_dir, "order_date >= '2019-10-01'")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for customer, products in checked_recommendations(spark, data_dir).items():
        baseline_products = islice(
            (
                product
                for product in popular_products
                if product not in train_purchases[customer]
            ),
            10,
        )
        hits += len(holdout_purchases.get(customer, set()).intersection(products))
        baseline_hits += len(
            holdout_purchases.get(customer, set()).intersection(baseline_products)
        )
    assert hits >= 1.4 * baseline_hits


def test_recommends_all_unpurchased_products_when_few_remain(spark, tmp_path):
    interactions = [(1, product) for product in range(1500)] + [
        (2, 1500),
        (2, 1501),
        (3, 1502),
    ]
    data_dir = write_tables(
        tmp_path,
        date_dimension=[(1, dt.date(2019, 1, 1))],
        sales_fact=[
            (n, 1, n, customer, product)
            for n, (customer, product) in enumerate(interactions)
        ],
    )
    rows = collect_sorted_rows(
        product_recommendations(spark, data_dir), "customer_id", "product_id"
    )
    assert [product for customer, product in rows if customer == 1] == [
        1500,
        1501,
        1502,
    ]
    assert Counter(customer for customer, _ in rows) == {1: 3, 2: 10, 3: 10}


def test_forecast_outperforms_yearly_mean_baseline(spark):
    baseline, forecast, actual = np.array(
        checked_forecast(spark, get_sample_data_dir("sf0.1"))
    ).T
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((baseline - actual) ** 2).sum()


def test_forecast_learns_weekly_closures_and_tolerates_outlier_date(spark, tmp_path):
    days = [dt.date(2018, 1, 1) + dt.timedelta(n) for n in range(699)]
    open_days = [dt.date(1919, 5, 5), *[day for day in days if day.weekday() != 6]]
    sales = enumerate(list(range(len(open_days))) * 10)
    data_dir = write_tables(
        tmp_path,
        date_dimension=enumerate(open_days),
        store_dimension=[(1, "Open"), (2, "Planned")],
        sales_fact=[(n, date_id, n, 1, 1, 1, 1, Decimal(10)) for n, date_id in sales],
    )
    for store, day, _, forecast in collect_sorted_rows(
        store_sales_forecast(spark, data_dir)
    ):
        assert forecast == pytest.approx(
            100 if store == 1 and day.weekday() != 6 else 0, abs=2
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, scale):
    probabilities, repurchased = map(
        pd.Series, zip(*checked_scores(spark, get_sample_data_dir(scale)))
    )
    mann_whitney_u = (
        probabilities.rank()[repurchased].sum()
        - repurchased.sum() * (repurchased.sum() + 1) / 2
    )
    assert mann_whitney_u / (repurchased.sum() * (~repurchased).sum()) >= 0.8
    assert probabilities.mean() == pytest.approx(repurchased.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (product_recommendations, "2019-10-01"),
        (repeat_purchase_scores, "2019-10-01"),
        (store_sales_forecast, "2019-12-01"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, tmp_path, job, cutoff):
    full_data_rows = collect_sorted_rows(job(spark, get_sample_data_dir("sf0.001")))
    train_only_rows = collect_sorted_rows(
        job(
            spark,
            write_tables_before_date(cutoff, get_sample_data_dir("sf0.001"), tmp_path),
        )
    )
    assert [row[:-1] for row in full_data_rows] == [row[:-1] for row in train_only_rows]
    assert [row[-1] for row in full_data_rows] == pytest.approx(
        [row[-1] for row in train_only_rows]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_most_price_estimates_are_within_tolerance(spark, scale):
    rows = checked_prices(spark, get_sample_data_dir(scale))
    assert all(0 < estimate < math.inf for _, _, estimate in rows)
    within_tolerance = [
        abs(estimate / float(known_price) - 1) <= 0.25
        for _, known_price, estimate in rows
        if known_price
    ]
    assert np.mean(within_tolerance) >= 0.5


def test_known_price_does_not_leak_into_its_own_estimate(spark, tmp_path):
    def estimate_prices(target_price: str, subdir: str) -> list[float]:
        product_templates = [("Acme Cable", "$10"), ("Acme Drone", "$500")]
        master_rows = [
            (n, *product_templates[n % 2], 1, None, 1, None) for n in range(2, 60)
        ]
        master_rows += [
            (0, "Acme Drone", target_price, 1, None, 1, None),
            {"product_id": 1},
        ]
        data_dir = write_tables(tmp_path / subdir, master_data=master_rows)
        return [
            row[2]
            for row in collect_sorted_rows(estimate_missing_prices(spark, data_dir))
        ]

    estimates_with_missing = estimate_prices("N/A", "unreadable")
    estimates_with_outlier = estimate_prices("$900000", "absurd")
    assert (
        estimates_with_missing[0]
        == pytest.approx(estimates_with_outlier[0])
        == pytest.approx(500, rel=0.1)
    )
    assert 10 < estimates_with_missing[1] < 500


def write_daily_sales(output_dir, days: list[dt.date], sales: list[tuple]) -> str:
    """Write fact, date and store tables for ``(day, product, store, sale)`` rows."""
    date_ids = {day: date_id for date_id, day in enumerate(days)}
    return write_tables(
        output_dir,
        date_dimension=enumerate(days),
        store_dimension=[(1, "First"), (2, "Second")],
        sales_fact=[
            (n, date_ids[day], n, None, product, store, None, Decimal(sale))
            for n, (day, product, store, sale) in enumerate(sales)
        ],
    )


@pytest.mark.parametrize("other_store_lines", [0, 200])
def test_forecast_adapts_to_downward_level_shift(spark, tmp_path, other_store_lines):
    days = [dt.date(2018, 1, 1) + dt.timedelta(n) for n in range(699)]
    sales = [(day, 1, 1, 10) for day in days[:516] * 40 + days[516:] * 2]
    sales += [(day, 1, 2, 10) for day in days] * other_store_lines
    forecast_df = store_sales_forecast(spark, write_daily_sales(tmp_path, days, sales))
    for store, _, _, amount in collect_sorted_rows(forecast_df):
        assert amount == pytest.approx(
            20 if store == 1 else 10 * other_store_lines, rel=0.12
        )


def test_price_model_learns_from_rare_term_in_large_vocabulary(spark, tmp_path):
    common_term_rows = [
        (n, f"Cable type{n % 600}", "$10", 1, None, 1, None) for n in range(2400)
    ]
    rare_term_rows = [
        (n, "Cable platinum", "N/A", 1, None, 1, None) for n in (2401, 2402)
    ]
    master_rows = [
        *common_term_rows,
        (2400, "Cable platinum", "$5000", 1, None, 1, None),
        *rare_term_rows,
    ]
    estimates = collect_sorted_rows(
        estimate_missing_prices(spark, write_tables(tmp_path, master_data=master_rows))
    )
    assert max(estimate for _, _, estimate in estimates[2401:]) > 300


def test_repeat_purchase_scores_separate_active_and_churned_on_small_dataset(
    spark, tmp_path
):
    days = [dt.date(2018, 1, 15) + dt.timedelta(30 * n) for n in range(21)]
    visits = [(customer, n) for customer in (1, 2) for n in range(21)] + [(3, 0)]
    data_dir = write_tables(
        tmp_path,
        date_dimension=enumerate(days),
        sales_fact=[
            (n, date_id, n, customer) for n, (customer, date_id) in enumerate(visits)
        ],
    )
    active_score, _, churned_score = (
        row[-1] for row in collect_sorted_rows(repeat_purchase_scores(spark, data_dir))
    )
    assert active_score > 0.7 > 0.3 > churned_score
