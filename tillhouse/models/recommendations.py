"""Product recommendations based on market basket analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.baskets import count_pairs_and_products
from tillhouse.operators.joins import (
    SALT_COL,
    fits_broadcast,
    find_hot_keys,
    lookup,
    union_all,
    with_salt_by,
)
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.ranking import top_per_key
from tillhouse.session import compute_partition_count, run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import StarSchema

# Pseudo-count added to the denominator, so that two orders out of two don't give 100% confidence.
_CONFIDENCE_SMOOTHING = 5

_RANKS_PER_PAGE = 1024


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    before: dt.date | str = "2019-10-01",
    k: int = 10,
    min_orders: int = 2,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Recommend ``k`` products per customer, excluding those they bought prior to ``before``.

    The model is a set of pairwise association rules that meet ``min_orders`` and
    ``min_confidence``. A product's score is the confidence of the rules that recommend it, summed
    over the customer's purchases. If the rules yield fewer than ``k`` products, the most popular
    products fill the list, with scores below those of any rule.
    """
    sales = StarSchema(spark, data_dir).sales(
        "customer_id",
        "order_id",
        "product_id",
        where=all_not_null("customer_id", "product_id"),
        on_days=F.col("order_date") < str(before),
    )

    def build_purchases_and_popular_candidates() -> (
        tuple[DataFrame, DataFrame, DataFrame, int]
    ):
        counts = sales.groupBy("customer_id", "product_id").agg(
            F.count("*").alias("purchases")
        )
        purchase_counts = materialize(counts)
        buyer_counts = materialize(purchase_counts.groupBy("product_id").count())
        return (
            purchase_counts,
            buyer_counts,
            *_get_popular_candidates(purchase_counts, buyer_counts, k),
        )

    (purchases, buyer_counts, popular_candidates, num_popular_rows), rules = (
        run_concurrently(
            spark,
            [
                build_purchases_and_popular_candidates,
                lambda: _mine_association_rules(sales, min_orders, min_confidence),
            ],
        )
    )
    rule_candidates, num_rule_rows = _apply_rules(purchases, buyer_counts, rules)

    # Each purchase yields several candidates with few duplicates, so shuffle them only once, then
    # score and take the top k within each partition. Skewed customers are salted by product.
    num_partitions = compute_partition_count(
        spark, num_rule_rows + num_popular_rows + purchases.count()
    )
    hot_keys = find_hot_keys(
        purchases.select("customer_id"), "customer_id", num_partitions
    )
    fallback_score = min_confidence / (F.min("popularity_rank") + 1)
    candidates = (
        with_salt_by(
            union_all([rule_candidates, popular_candidates, purchases]),
            "customer_id",
            hot_keys,
            "product_id",
        )
        .repartition(num_partitions, "customer_id", SALT_COL)
        .groupBy("customer_id", SALT_COL, "product_id")
        .agg(
            F.coalesce(F.sum("evidence") / 1e6, fallback_score).alias("score"),
            F.count("purchases").alias("owned"),
        )
        .filter(F.col("owned") == 0)
    )
    sort_order = [F.desc("score"), "product_id"]
    partial_top_k = top_per_key(
        candidates, ["customer_id", SALT_COL], sort_order, k, "recommendation_rank"
    )
    merged = partial_top_k.repartition(
        compute_partition_count(spark, num_popular_rows), "customer_id"
    )
    top_k = top_per_key(merged, ["customer_id"], sort_order, k, "recommendation_rank")
    return top_k.select("customer_id", "recommendation_rank", "product_id", "score")


def _mine_association_rules(
    sales: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return ``product_id``, ``suggestion`` and ``confidence`` (integer millionths, for exact sums).

    A product's confidences sum to less than the mean size of its orders. Even the best seller
    therefore has few rules, which limits the fan-out when joining rules to purchases.
    """
    order_lines = sales.filter(all_not_null("order_id")).select(
        "order_id", "product_id"
    )
    pairs, _ = count_pairs_and_products(order_lines, min_orders)
    directed_rules = [
        F.struct(
            F.col(f"product_{antecedent}").alias("product_id"),
            F.col(f"product_{consequent}").alias("suggestion"),
            (
                F.col("pair_orders")
                / (F.col(f"orders_{antecedent}") + _CONFIDENCE_SMOOTHING)
            ).alias("confidence"),
        )
        for antecedent, consequent in (("a", "b"), ("b", "a"))
    ]
    confidence = F.col("confidence")
    rules = pairs.select(F.inline(F.array(*directed_rules))).filter(
        confidence >= min_confidence
    )
    return rules.select(
        "product_id", "suggestion", F.ceil(confidence * 1e6).alias("confidence")
    )


def _apply_rules(
    purchases: DataFrame, buyer_counts: DataFrame, rules: DataFrame
) -> tuple[DataFrame, int]:
    """Return one ``evidence`` row per purchase and matching rule, along with the row count."""
    rule = F.struct("suggestion", "confidence")
    rules_by_product = materialize(
        rules.groupBy("product_id").agg(F.collect_list(rule).alias("rules"))
    )
    num_rows = _sum_column(
        lookup(rules_by_product, buyer_counts, "product_id"),
        F.size("rules") * F.col("count"),
    )
    num_partitions = compute_partition_count(
        purchases.sparkSession, num_rows + purchases.count()
    )
    if fits_broadcast(rules_by_product):
        purchases = purchases.repartition(num_partitions, "customer_id", "product_id")
    matched = lookup(
        purchases, rules_by_product, "product_id", partitions=num_partitions
    )
    candidates = matched.select("*", F.inline("rules")).select(
        "customer_id",
        F.col("suggestion").alias("product_id"),
        (F.col("purchases") * F.col("confidence")).alias("evidence"),
    )
    return candidates, num_rows


def _get_popular_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return the ``n + k`` most popular products for each customer who has bought ``n`` products.

    This leaves ``k`` candidates after excluding past purchases. Ranks are generated in pages, so
    the long list for a customer who has bought nearly everything is spread across tasks. Also
    returns an upper bound on the row count.
    """
    ranked = number_rows(
        buyer_counts, [F.desc("count"), "product_id"], "popularity_rank"
    ).drop("count")
    max_ranks = materialize(
        purchases.groupBy("customer_id").agg((F.count("*") + k).alias("depth"))
    )
    first_rank = F.col("first")
    max_rank = F.col("depth")
    page_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_PAGE))
    pages = max_ranks.withColumn("first", F.explode(page_starts))
    ranks = F.explode(
        F.sequence(first_rank, F.least(first_rank + _RANKS_PER_PAGE - 1, max_rank))
    )
    num_rows = _sum_column(max_ranks, max_rank)
    num_partitions = compute_partition_count(purchases.sparkSession, num_rows)
    customer_ranks = pages.repartition(num_partitions, "customer_id", "first").select(
        "customer_id", ranks.alias("popularity_rank")
    )
    return (
        lookup(customer_ranks, ranked, "popularity_rank", partitions=num_partitions),
        num_rows,
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
