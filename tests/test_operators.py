"""Test scalable operators against brute-force reference results and on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    NO_COALESCE,
    NO_BROADCAST,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tillhouse.operators import baskets, graphs, joins, ordered, ranking
from tillhouse.operators.cube import cube_with_distinct
from tillhouse.operators.integrity import compute_fingerprint
from tillhouse.operators.key_ranges import (
    coarsen_ranges,
    compute_key_ranges,
    ranges_overlap,
)
from tillhouse.schemas import ID, build_schema
from tillhouse.session import create_small_dataframe


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, NO_COALESCE):
        yield


def create_numeric_df(spark, rows, *columns):
    return create_small_dataframe(
        spark, rows, build_schema(**dict.fromkeys(columns, ID))
    )


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate (key, step, value) rows; about half have key 1 and a sixth have a null key."""
    rng = random.Random(num_rows)
    keys = [
        rng.choice([1, 1, 1, None, rng.randrange(50), step]) for step in range(num_rows)
    ]
    return [(key, step, rng.randrange(-5, 40)) for step, key in enumerate(keys)]


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(spark, how):
    df = create_numeric_df(spark, generate_skewed_rows(6000), "key", "step", "value")
    lookup_df = create_numeric_df(
        spark, [(key, -key) for key in range(1, 3000, 2)] + [(None, 0)], "key", "label"
    )
    with settings(spark, NO_BROADCAST):
        joined_df = joins.lookup(df, lookup_df, "key", how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )
        assert (
            largest_partition_share(joined_df)
            < 0.34
            < largest_partition_share(df.join(lookup_df, "key", how))
        )


def test_lookup_broadcasts_only_below_the_threshold(spark):
    df = spark.range(100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup(df, spark.range(1000), "id")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            joins.lookup(df, spark.range(2000), "id")
        )


def test_exploded_dataframe_is_not_broadcastable(spark):
    exploded_df = spark.range(1).select(F.explode(F.sequence("id", F.lit(10**9))))
    assert not joins.fits_broadcast(exploded_df)


def test_salted_join_recovers_from_lost_shuffle_files(spark):
    """Read the first partitions from the original shuffle and the rest from a recomputed one."""
    df = (
        spark.range(20_000)
        .repartition("id")
        .select((F.col("id") % 2).alias("key"), "id")
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    with settings(spark, NO_BROADCAST):
        row_iterator = joins.lookup(
            df, spark.range(2).toDF("key"), "key"
        ).toLocalIterator()
        collected_rows = list(islice(row_iterator, 8000))
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        collected_rows += row_iterator
    assert sorted(row.id for row in collected_rows) == list(range(20_000))


def test_anti_join_with_small_left_side_avoids_shuffling_large_table(spark):
    unmatched_df = joins.anti_join(
        spark.range(4_999_998, 5_000_002), spark.range(5_000_000), ["id"]
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(unmatched_df)
    assert collect_sorted_rows(unmatched_df) == [(5_000_000,), (5_000_001,)]


def test_first_per_key_sorts_nulls_last_and_returns_whole_rows(spark):
    df = create_numeric_df(
        spark, [(1, None, 1), (1, 5, None), (1, 6, 0), (2, None, None)], "key", "a", "b"
    )
    first_df = ranking.first_per_key(df, "key", ["a", "b"])
    assert collect_sorted_rows(first_df) == [(1, 5, None), (2, None, None)]


def test_top_per_key_limits_rows_before_the_shuffle(spark):
    df = create_numeric_df(spark, generate_skewed_rows(100), "key", "step", "value")
    plan = get_physical_plan(ranking.top_per_key(df, ["key"], ["step"], 3, "rank"))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_number_rows_follows_sort_order_and_splits_duplicates_across_partitions(spark):
    values = [(value,) for value, _, _ in generate_skewed_rows(8000)]
    df = create_numeric_df(spark, values, "key")
    sort_order = ranking.nulls_last(["key"])
    expected = sorted(
        (value for (value,) in values), key=lambda value: (value is None, value)
    )
    numbered_df = ordered.number_rows(df, sort_order, "n", after=10)
    assert collect_sorted_rows(numbered_df) == list(enumerate(expected, 11))
    rows_per_file = numbered_df.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in rows_per_file) < 0.25 * len(values)


def test_range_partitioned_windows_match_builtin_windows(spark):
    df = create_numeric_df(spark, generate_skewed_rows(3000), "key", "step", "value")
    value_col = F.col("value")
    sparse_col = F.when(F.col("step") < 20, F.col("step"))
    row_filter = ~F.col("step").between(500, 2200)
    actual_df = ordered.with_window_columns(
        ordered.partition_by_range(df, ["key", "step"]).filter(row_filter),
        "key",
        sums={"so_far": value_col},
        previous={"last_rare": sparse_col},
        following={"next": value_col},
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = df.filter(row_filter).withColumns(
        {
            "so_far": F.sum(value_col).over(window),
            "last_rare": F.last(sparse_col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next": F.lead(value_col).over(window),
        }
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_quantiles_are_exact(spark):
    rows = [row for row in generate_skewed_rows(2000) if row[0] is not None]
    fractions = {"third": Fraction(1, 3), "half": Fraction(1, 2), "all": Fraction(1)}
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key].append(value)
    counts_df = ordered.value_counts(
        create_numeric_df(spark, rows, "key", "step", "value"), "key", "value"
    )
    assert collect_sorted_rows(
        ordered.compute_exact_quantiles(counts_df, "key", "value", fractions)
    ) == [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(fraction * len(values)) - 1]
                for fraction in fractions.values()
            ],
        )
        for key, values in sorted(values_by_key.items())
    ]


def test_cube_with_distinct_matches_builtin_cube(spark):
    rng = random.Random(3)
    keys = ["a", "b", "c"]
    rows = [
        (*row, *rng.choices([None, 1, 1, 1, 2], k=3))
        for row in generate_skewed_rows(900)
    ]
    df = create_numeric_df(spark, rows, "order", "step", "value", *keys)
    expected_df = df.cube(*keys).agg(
        F.grouping_id().alias("grouping_level"),
        F.sum("value").alias("value"),
        F.count_distinct("order").alias("orders"),
    )
    cube_df = cube_with_distinct(df, keys, ["value"], "order", "orders")
    assert collect_sorted_rows(cube_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    original = [(1, None), (2, 3)]
    variants = [original, original[::-1], [(None, 1), (2, 3)], original * 2]
    baseline, reordered, *others = [
        compute_fingerprint(create_numeric_df(spark, rows, "a", "b"))
        for rows in variants
    ]
    assert baseline == reordered and baseline not in others


def generate_order_lines(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    order_sizes = [rng.randint(1, 5) for _ in range(150)] + [8, 9, 12, 12, 20, 40]
    order_ids = [
        order_id for order_id, size in enumerate(order_sizes) for _ in range(size)
    ]
    return [(order_id, rng.randint(-3, 25)) for order_id in order_ids]


def count_frequent_itemsets(
    lines: list[tuple], size: int, min_orders: int
) -> dict[tuple, int]:
    products_by_order = defaultdict(set)
    for order_id, product_id in lines:
        products_by_order[order_id].add(product_id)
    counts = Counter(
        itemset
        for basket in products_by_order.values()
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize(
    ("min_orders", "block_size"), [(1, 5), (2, 2), (4, 5), (3, 100)]
)
def test_frequent_pairs(spark, min_orders, block_size):
    lines = generate_order_lines(min_orders)
    lines_df = create_numeric_df(spark, lines, "order_id", "product_id")
    expected = [
        (*pair, count)
        for pair, count in count_frequent_itemsets(lines, 2, min_orders).items()
    ]
    assert collect_sorted_rows(
        baskets.find_frequent_pairs(lines_df, min_orders, block_size)
    ) == sorted(expected)


def test_frequent_itemsets_of_every_size_with_large_orders(spark):
    lines = generate_order_lines(9)
    lines_df = create_numeric_df(spark, lines, "order_id", "product_id")
    itemsets_df = baskets.find_frequent_itemsets(
        lines_df, min_orders=3, max_size=4, block_size=4
    )
    expected = [
        (",".join(map(str, itemset)), size, count)
        for size in (2, 3, 4)
        for itemset, count in count_frequent_itemsets(lines, size, 3).items()
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert collect_sorted_rows(itemsets_df) == sorted(expected)


def test_full_catalogue_orders_are_counted_without_pair_explosion(spark):
    """Generating all pairs for either of the two large orders would produce five billion rows."""
    large_orders_df = spark.range(200_000).select(
        F.col("id") % 2, F.floor(F.col("id") / 2)
    )
    lines_df = create_numeric_df(
        spark, [(7, 5), (7, 99_999)], "order_id", "product_id"
    ).union(large_orders_df)
    assert collect_sorted_rows(baskets.find_frequent_pairs(lines_df, 3)) == [
        (5, 99_999, 3)
    ]


def test_connected_components_of_long_path_star_and_clique(spark):
    nodes = random.Random(5).sample(range(-5000, 5000), 900)
    path = nodes[:400]
    star = nodes[400:880]
    clique = nodes[880:]
    star_edges = [(star[0], node) for node in star[1:]]
    edges = [*zip(path, path[1:]), *star_edges, *combinations(clique, 2)]
    components_df = graphs.connected_components(
        create_numeric_df(spark, map(sorted, edges), "low", "high")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (path, star, clique)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST], ids=["small", "large"])
def test_pagerank_is_within_tolerance_at_every_node(spark, overrides):
    """A star, a path and an isolated edge are bipartite, which is the slowest case to converge."""
    rng = random.Random(8)
    edges = [(0, node, rng.randint(3, 900)) for node in range(1, 200)]
    edges += [(node, node + 1, 3) for node in range(199, 260)] + [(261, 262, 5000)]
    weights = np.zeros((263, 263))
    for low, high, weight in edges:
        weights[low, high] = weights[high, low] = weight
    transition_matrix = weights / weights.sum(axis=0)
    expected_ranks = np.linalg.solve(
        np.eye(263) - 0.85 * transition_matrix, np.full(263, 0.15 / 263)
    )

    with settings(spark, overrides):
        rows = collect_sorted_rows(
            graphs.pagerank(
                create_numeric_df(spark, edges, "low", "high", "weight"), 0.85, 0.001
            )
        )
    assert [row[:2] for row in rows] == list(enumerate((weights > 0).sum(axis=0)))
    assert [row[2] for row in rows] == pytest.approx(expected_ranks, rel=0.001)
    assert sum(row[2] for row in rows) == pytest.approx(1, abs=1e-9)


def test_all_hot_keys_are_salted_when_too_many_to_inline_in_plan(spark):
    df = spark.range(20_000).select(
        F.nullif(F.col("id") % 100, F.lit(0)).alias("key"), "id"
    )
    lookup_df = spark.range(90).toDF("key").withColumn("double", F.col("key") * 2)
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "100"}):
        assert joins.find_hot_keys(df, "key") == {key or None: 4 for key in range(100)}
        joined_rows = collect_sorted_rows(
            joins.lookup(df, lookup_df, "key", "left"), "id", "double"
        )
    assert joined_rows == [
        (n, n % 100 * 2 if 0 < n % 100 < 90 else None) for n in range(20_000)
    ]


def test_hot_keys_are_detected_per_column(spark):
    df = spark.range(6400).select(
        "id",
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("half_null"),
        F.when(F.col("id") % 4 == 0, "same")
        .otherwise(F.col("id").cast("string"))
        .alias("name"),
        F.lit(7).alias("constant"),
    )
    expected = {
        "id": {},
        "half_null": {None: 16},
        "name": {"same": 8},
        "constant": {7: 32},
    }
    assert joins.find_hot_keys_by_column(df, df.columns) == expected
    assert joins.find_hot_keys_by_column(df.limit(0), ["id"]) == {"id": {}}


def test_key_ranges_cover_all_keys_with_tight_bounds(spark):
    keys = [None, -(2**63), 5, 700_000, *range(1_000_000, 1_003_000), 2**63 - 1]
    ranges = compute_key_ranges(create_numeric_df(spark, zip(keys), "key"), "key")[
        "key"
    ]
    assert all(ranges_overlap(ranges, [(key, key)]) for key in keys[1:])
    assert sum(high - low + 1 for low, high in ranges) == len(keys) - 1
    assert coarsen_ranges(ranges, 3) == [
        (keys[1], keys[1]),
        (5, 1_002_999),
        (keys[-1], keys[-1]),
    ]
