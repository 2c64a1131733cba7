"""Exact frequent pair and itemset mining for orders of any size.

Generating an order's product pairs is quadratic in its size, so it is done directly only for orders
of bounded size. Larger orders are pruned using the minimum support ``t``, as in prefix filtering
for set similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each product's ``t - 1`` largest
orders are deferred. Two products that share ``t`` orders are still paired in the smallest of them,
so no frequent pair is missed, and the deferred orders are then probed only for those candidate
pairs. An order containing the whole catalogue therefore generates no candidates.

Larger itemsets reduce to the same problem: among the orders that contain a frequent itemset, the
``prefix``, find the frequent pairs of additional products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ranking import top_per_key
from tillhouse.session import compute_partition_count, run_concurrently
from tillhouse.sources.scratch import ScratchSpace, materialize

# Maximum number of an order's products to pair within a single row.
BLOCK_SIZE = 512

_BASKET_KEYS = ["prefix", "order_id"]
_ITEM_KEYS = ["prefix", "product_id"]
_PAIR_KEYS = ["prefix", "product_a", "product_b"]


@dataclass(frozen=True)
class _FrequentPairs:
    """Frequent pairs with their ``pair_orders`` count, and their per-order occurrences."""

    frequent: DataFrame
    occurrences: DataFrame
    had_large_orders: bool


def find_frequent_pairs(
    order_lines: DataFrame, min_orders: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``product_a < product_b`` that co-occur in at least ``min_orders`` orders.

    ``order_id`` and ``product_id`` must be non-null. Duplicates within an order count once.
    """
    items = order_lines.select(F.lit("").alias("prefix"), "order_id", "product_id")
    pairs = _find_pairs(
        items, min_orders, block_size, ScratchSpace(order_lines.sparkSession)
    )
    return pairs.frequent.drop("prefix")


def count_pairs_and_products(
    order_lines: DataFrame, min_orders: int
) -> tuple[DataFrame, DataFrame]:
    """Return the result of ``find_frequent_pairs``, and every product with its order ``count``.

    The pairs also include these per-product counts, as ``orders_a`` and ``orders_b``.
    """
    pair_counts, product_counts = run_concurrently(
        order_lines.sparkSession,
        [
            lambda: materialize(find_frequent_pairs(order_lines, min_orders)),
            lambda: materialize(order_lines.distinct().groupBy("product_id").count()),
        ],
    )
    pairs = pair_counts
    for side in ("a", "b"):
        side_counts = product_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(pairs, side_counts, f"product_{side}", skew_of=pair_counts)
    return pairs.select(*pair_counts.columns, "orders_a", "orders_b"), product_counts


def find_frequent_itemsets(
    order_lines: DataFrame, min_orders: int, max_size: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` products found in at least ``min_orders`` orders."""
    scratch = ScratchSpace(order_lines.sparkSession)
    next_prefix = F.concat("prefix", "product_a", F.lit(","))
    product_ids = F.concat(next_prefix, "product_b").alias("product_ids")
    items = order_lines.select(F.lit("").alias("prefix"), "order_id", "product_id")
    levels, pairs = [], None
    for size in range(2, max_size + 1):
        # Baskets only shrink at each level, so skip the size check once none are large.
        if pairs is None or pairs.had_large_orders:
            pairs = _find_pairs(items, min_orders, block_size, scratch)
        else:
            pairs = _find_pairs_in_small_orders(items, min_orders)
        itemsets = pairs.frequent.select(
            product_ids,
            F.lit(size).alias("set_size"),
            F.col("pair_orders").alias("order_count"),
        )
        if size < max_size:
            itemsets = scratch.store(itemsets)
            extensions = pairs.occurrences.select(
                product_ids,
                next_prefix.alias("prefix"),
                "order_id",
                F.col("product_b").alias("product_id"),
            )
            frequent_extensions = lookup(
                extensions, itemsets.select("product_ids"), "product_ids", "left_semi"
            )
            items = scratch.store(frequent_extensions.drop("product_ids"))
        levels.append(itemsets)
    return union_all(levels)


def _find_pairs(
    items: DataFrame, min_orders: int, block_size: int, scratch: ScratchSpace
) -> _FrequentPairs:
    large_baskets = (
        items.groupBy(*_BASKET_KEYS).count().filter(F.col("count") > block_size)
    )
    large_orders = scratch.store(
        large_baskets.groupBy("order_id").agg(F.max("count").alias("size"))
    )
    if large_orders.isEmpty():
        return _find_pairs_in_small_orders(items, min_orders)

    small_order_items = lookup(items, large_orders, "order_id", "left_anti")
    large_order_items = scratch.store(
        lookup(items, large_orders, "order_id").distinct()
    )
    largest_first = [F.desc("size"), "order_id"]
    deferred_items = top_per_key(
        large_order_items, _ITEM_KEYS, largest_first, min_orders - 1, "rank"
    )
    deferred_orders = scratch.store(
        deferred_items.groupBy(*_ITEM_KEYS).agg(
            F.collect_list("order_id").alias("held")
        )
    )
    is_deferred = F.array_contains("held", F.col("order_id")).eqNullSafe(True)
    remaining_items = lookup(
        large_order_items, deferred_orders, "product_id", "left", within=["prefix"]
    ).filter(~is_deferred)

    generated_pairs = union_all(
        [
            _generate_pairs_by_order(small_order_items),
            _generate_pairs_by_block(remaining_items, block_size),
        ]
    )
    candidates = scratch.store(_count_pairs(generated_pairs))
    probed_pairs = scratch.store(
        _probe_candidate_pairs(candidates, deferred_orders, large_order_items)
    )
    totals = candidates.join(
        probed_pairs.groupBy(*_PAIR_KEYS).count(), _PAIR_KEYS, "left"
    ).select(
        *_PAIR_KEYS, (F.col("pair_orders") + F.zeroifnull("count")).alias("pair_orders")
    )
    frequent = totals.filter(F.col("pair_orders") >= min_orders)
    return _FrequentPairs(
        frequent, union_all([generated_pairs, probed_pairs]), had_large_orders=True
    )


def _find_pairs_in_small_orders(items: DataFrame, min_orders: int) -> _FrequentPairs:
    occurrences = _generate_pairs_by_order(items)
    frequent = _count_pairs(occurrences).filter(F.col("pair_orders") >= min_orders)
    return _FrequentPairs(frequent, occurrences, had_large_orders=False)


def _collect_product_sets(items: DataFrame, keys: list[str]) -> DataFrame:
    return items.groupBy(*keys).agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*_PAIR_KEYS).agg(F.count("*").alias("pair_orders"))


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        *_BASKET_KEYS, "products", F.posexplode("products").alias("at", "product_a")
    )
    later_products = F.slice("products", F.col("at") + 2, F.size("products"))
    return exploded.select(
        *_BASKET_KEYS, "product_a", F.explode(later_products).alias("product_b")
    )


def _generate_pairs_by_order(items: DataFrame) -> DataFrame:
    """Generate product pairs for small orders, sizing partitions by the number of output pairs."""
    basket_sizes = items.groupBy(*_BASKET_KEYS).count()
    size = F.col("count")
    (num_lines_and_pairs,) = basket_sizes.agg(F.sum(size * (size + 1) / 2)).first()
    num_partitions = compute_partition_count(
        items.sparkSession, num_lines_and_pairs or 0
    )
    # The prefix may be a constant. Partitioning by it directly would make groupBy shuffle again.
    partitioned = items.withColumn("_place", F.hash(*_BASKET_KEYS)).repartition(
        num_partitions, "_place"
    )
    return _generate_pairs_within_blocks(
        _collect_product_sets(partitioned, ["_place", *_BASKET_KEYS])
    )


def _generate_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Pair the non-deferred items of large orders in blocks, so no task processes a whole order."""
    num_blocks = F.ceil(F.col("size") / block_size)
    bucketed = items.withColumn("block", F.pmod(F.xxhash64("product_id"), num_blocks))
    blocks = _collect_product_sets(bucketed, [*_BASKET_KEYS, "block"])
    replicated_blocks = blocks.filter(F.col("block") > 0).select(
        *_BASKET_KEYS,
        F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"),
        F.col("products").alias("others"),
    )
    cross_block_pairs = (
        replicated_blocks.join(blocks, [*_BASKET_KEYS, "block"])
        .withColumn("one", F.explode("products"))
        .withColumn("other", F.explode("others"))
        .select(
            *_BASKET_KEYS,
            F.least("one", "other").alias("product_a"),
            F.greatest("one", "other").alias("product_b"),
        )
    )
    return union_all([_generate_pairs_within_blocks(blocks), cross_block_pairs])


def _probe_candidate_pairs(
    candidates: DataFrame, deferred_orders: DataFrame, large_order_items: DataFrame
) -> DataFrame:
    """Return each candidate pair's occurrences in orders deferred for either of its products."""

    def select_for_side(df: DataFrame, side: str, column: Column | str) -> DataFrame:
        return df.select("prefix", F.col("product_id").alias(side), column)

    probes = candidates.select(*_PAIR_KEYS)
    for side in ("product_a", "product_b"):
        deferred = select_for_side(
            deferred_orders, side, F.col("held").alias(f"held_by_{side}")
        )
        probes = lookup(probes, deferred, side, within=["prefix"], skew_of=candidates)
    deferred_order_ids = F.array_union("held_by_product_a", "held_by_product_b")
    probes = probes.select(*_PAIR_KEYS, F.explode(deferred_order_ids).alias("order_id"))
    for side in ("product_a", "product_b"):
        probes = probes.join(
            select_for_side(large_order_items, side, "order_id"),
            [*_BASKET_KEYS, side],
            "left_semi",
        )
    return probes
