"""Tests that task and shuffle sizes stay bounded, even with few shuffle partitions configured."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_matches,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_read,
    settings,
    write_tables,
)
from tillhouse import session
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.cube import cube_with_distinct
from tillhouse.reports.sales import sales_cube, star_join
from tillhouse.schemas import DIMENSIONS
from tillhouse.warehouse.star import StarSchema

DAYS = [(1, dt.date(2019, 1, 1))]


@pytest.fixture(autouse=True)
def one_partition(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def get_shuffle_partition_counts(df, key: str = r"\w*") -> list[int]:
    """Return partition counts for shuffles whose first key matches ``key``, last shuffle first."""
    shuffles = re.findall(
        rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)", get_physical_plan(df)
    )
    return list(map(int, shuffles))


def test_recommendation_partitions_scale_with_candidate_count(spark, tmp_path):
    facts = [(n, 1, n, n, n % 3) for n in range(2500)]
    data_dir = write_tables(tmp_path, date_dimension=DAYS, sales_fact=facts)
    recommendations_df = product_recommendations(spark, data_dir, k=1000)
    assert set(get_shuffle_partition_counts(recommendations_df, "customer_id")) == {3}
    assert recommendations_df.count() == 5000


def test_splitting_skewed_customer_preserves_recommendations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    customers = [rng.choice([0, rng.randrange(40)]) for _ in range(100)]
    facts = [(n, 1, n // 6, customers[n // 6], rng.randrange(150)) for n in range(600)]
    data_dir = write_tables(tmp_path, date_dimension=DAYS, sales_fact=facts)
    single_task_rows = collect_sorted_rows(product_recommendations(spark, data_dir))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 150)
    with settings(spark, NO_BROADCAST):
        assert (
            collect_sorted_rows(product_recommendations(spark, data_dir))
            == single_task_rows
        )


def test_frequent_pair_partitions_scale_with_pair_count(spark):
    row_id = F.col("id")
    lines_df = (
        spark.range(10_000).select(row_id % 20, row_id).toDF("order_id", "product_id")
    )
    count_partitions, pair_partitions = get_shuffle_partition_counts(
        find_frequent_pairs(lines_df, 2)
    )
    assert (count_partitions, pair_partitions) == (1, 3)


def test_cube_partitions_scale_with_row_count(spark):
    row_id = F.col("id")
    for n_rows, n_partitions in [(1_000_000, 2), (3_000_000, 6)]:
        df = spark.range(n_rows).withColumns(
            {"a": row_id % 3, "b": row_id % 5, "value": F.lit(1)}
        )
        cube_df = cube_with_distinct(df, ["a", "b"], ["value"], "id", "ids")
        assert get_shuffle_partition_counts(cube_df) == [1, 1, n_partitions]


def test_cube_counts_skewed_order_once_across_partitions(spark, tmp_path, monkeypatch):
    orders = [[None, 0, n // 10][n % 3] for n in range(600)]
    data_dir = write_tables(
        tmp_path,
        date_dimension=DAYS,
        customer_dimension=[(0, "a", "Male"), (1, "b", "Female")],
        sales_fact=[
            (n, n % 2, order, n % 7, 1, n % 5, n % 11 or None, Decimal(n))
            for n, order in enumerate(orders)
        ],
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    with settings(spark, NO_BROADCAST):
        assert_matches(sales_cube(spark, data_dir), data_dir, "sales_cube")


@pytest.fixture
def large_dimensions(spark, tmp_path):
    """A warehouse of 20,000 sales whose orders, customers and products can't be broadcast."""
    rng = random.Random(2)

    def random_skewed_key() -> int | None:
        return rng.randrange(100 if rng.random() < 0.9 else 3050) or None

    dimension_keys = [*range(3000), 5, 2500]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        yield write_tables(
            tmp_path,
            date_dimension=DAYS,
            order_dimension=zip([*range(3990), 7]),
            customer_dimension=[(n, f"customer {n}", None) for n in dimension_keys],
            product_dimension=[(n, f"product {n}", Decimal(n)) for n in dimension_keys],
            store_dimension=[(1, "store")],
            supplier_dimension=[(1, "supplier")],
            sales_fact=[
                (n, 1, n // 5 or None, random_skewed_key(), random_skewed_key(), 1, 1)
                for n in range(20_000)
            ],
        )


def count_shuffled_fact_rows(plan) -> int:
    """Count the fact rows written by the shuffles in an executed physical plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_fact_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_fact_rows(plan.plan())
    child_rows = sum(
        count_shuffled_fact_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    if name == "Exchange" and "transaction_id" in list(plan.schema().fieldNames()):
        return child_rows + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_rows


def test_star_join_shuffles_only_facts_with_infrequent_keys(spark, large_dimensions):
    joined_df = star_join(spark, large_dimensions)
    assert_matches(joined_df, large_dimensions, "star_join")
    joined_df.collect()
    assert (
        0
        < count_shuffled_fact_rows(joined_df._jdf.queryExecution().executedPlan())
        < 5000
    )


def test_left_join_flattening_keeps_null_and_unmatched_keys(spark, large_dimensions):
    joined_df = StarSchema(spark, large_dimensions).flattened(*DIMENSIONS, how="left")
    sql = """SELECT transaction_id, customer_name, product_name FROM sales_fact
             LEFT JOIN customer_dimension USING (customer_id)
             LEFT JOIN product_dimension USING (product_id)"""
    names_df = joined_df.select("transaction_id", "customer_name", "product_name")
    assert_matches(names_df, large_dimensions, sql)


def test_single_sample_finds_hot_keys_for_both_dimensions(
    spark, tmp_path, large_dimensions
):
    def make_skewed_key(n: int, rare_every: int) -> int | None:
        return n % (100 if n % rare_every else 3050) or None

    facts = [
        (n // 2, 1, 1, make_skewed_key(n, 11), make_skewed_key(n, 13))
        for n in range(100_000)
    ]
    star = StarSchema(spark, write_tables(tmp_path, sales_fact=facts))
    results = []
    rows_read = count_rows_read(
        spark, lambda: results.append(star.flattened(*DIMENSIONS, how="left"))
    )
    assert len(facts) < rows_read < 3.5 * len(facts)

    sql = """SELECT transaction_id, customer_name, product_name FROM sales_fact
             LEFT JOIN customer_dimension USING (customer_id)
             LEFT JOIN product_dimension USING (product_id)"""
    names_df = results[0].select("transaction_id", "customer_name", "product_name")
    assert_matches(names_df, large_dimensions, sql)
    names_df.collect()
    assert (
        0
        < count_shuffled_fact_rows(names_df._jdf.queryExecution().executedPlan())
        < len(facts) / 4
    )
