"""Market basket reports: order contents and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_exact_fraction, coalesce_to_zero, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_pairs_and_products,
)
from tillhouse.operators.graphs import connected_components, pagerank
from tillhouse.operators.joins import lookup
from tillhouse.warehouse.star import StarSchema


def order_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each order's size, total value, store count and top product by sales.

    Lines are pre-aggregated by order and product, and by order and store. An order's lines are
    never collected in a single task, so this scales to orders of any size.
    """
    star = StarSchema(spark, data_dir)
    order_lines = star.fact().filter(all_not_null("order_id"))
    sort_key = F.struct((-F.col("sale")).alias("shortfall"), "product_id")
    top_product = F.min(F.when(all_not_null("product_id"), sort_key))
    order_totals = (
        order_lines.groupBy("order_id", "product_id")
        .agg(F.count("*").alias("lines"), total("sale").alias("sale"))
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("product_id").alias("product_count"),
            total("sale").alias("order_total"),
            top_product["product_id"].alias("top_product_id"),
        )
    )
    store_counts = order_lines.groupBy("order_id").agg(
        F.count_distinct("store_id").alias("store_count")
    )
    count_columns = ["line_count", "product_count", "store_count"]
    return (
        star.table("order_dimension")
        .join(order_totals, "order_id", "left")
        .join(store_counts, "order_id", "left")
        .fillna(0, count_columns)
        .select(
            "order_id",
            *count_columns,
            coalesce_to_zero("order_total").alias("order_total"),
            "top_product_id",
        )
    )


def product_pairs(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that appear in at least ``min_orders`` orders, with their lift.

    A lift above 1 means the products co-occur more often than expected if they were independent.
    """
    order_lines = _read_order_lines(spark, data_dir)
    pairs, _ = count_pairs_and_products(order_lines, min_orders)
    order_count = order_lines.agg(F.count_distinct("order_id")).scalar()
    support_product = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("pair_orders").cast("double") * order_count / support_product
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find itemsets of up to ``max_size`` products that occur in at least ``min_orders`` orders."""
    return find_frequent_itemsets(
        _read_order_lines(spark, data_dir), min_orders, max_size
    )


def product_families(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = 2,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are linked if they share at least ``min_orders`` orders and the Jaccard similarity
    of their order sets is at least ``min_overlap``. A family's id is its lowest product id.
    """
    pairs, products = count_pairs_and_products(
        _read_order_lines(spark, data_dir), min_orders
    )
    intersection_size = F.col("pair_orders")
    threshold = to_exact_fraction(min_overlap)
    union_size = F.col("orders_a") + F.col("orders_b") - intersection_size
    linked_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    components = connected_components(_pairs_to_edges(linked_pairs)).toDF(
        "product_id", "family_id"
    )

    non_root_counts = components.groupBy("family_id").count()
    members = products.join(components, "product_id", "left").select(
        "product_id", F.coalesce("family_id", "product_id").alias("family_id")
    )
    return lookup(
        members, non_root_counts, "family_id", "left", skew_of=components
    ).select(
        "product_id", "family_id", (F.zeroifnull("count") + 1).alias("family_size")
    )


def product_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = 3,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Score products by their PageRank centrality in the co-purchase graph.

    Edges connect products that share at least ``min_orders`` orders and are weighted by the shared
    order count. Each score has a relative error of at most ``tolerance``.
    """
    edges = _pairs_to_edges(
        find_frequent_pairs(_read_order_lines(spark, data_dir), min_orders)
    )
    return pagerank(edges, damping, tolerance).withColumnRenamed("node", "product_id")


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ("order_id", "product_id")
    return StarSchema(spark, data_dir).fact(*keys).filter(all_not_null(*keys))


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("product_a", "product_b", "pair_orders").toDF(
        "low", "high", "weight"
    )
