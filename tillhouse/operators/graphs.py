"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

State is checkpointed to shared storage between passes. This truncates the lineage and limits
recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    SALT_COL,
    fits_broadcast,
    find_hot_keys,
    kept_in_place,
    lookup,
    union_all,
    replicate_hot_keys,
    with_salt,
)
from tillhouse.sources.scratch import ScratchSpace

_ITERATIONS_PER_PASS = 9
_MAX_PASSES = 100
_NODE_STATE_COLUMNS = ("degree", "rank", "earlier")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` lists each edge once, from a ``low`` to a ``high`` node. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., 2014). The edge count never
    grows, and a path graph converges in a logarithmic number of passes.
    """
    scratch = ScratchSpace(edges.sparkSession)
    edges = scratch.store(edges.select("low", "high"))
    low = F.col("low")
    high = F.col("high")
    min_neighbour = F.col("lowest")
    while not _is_star_forest(edges):
        large_star_df = _with_min_neighbour(edges, "low").select(
            F.coalesce(min_neighbour, low).alias("low"), high
        )
        edges = scratch.store(large_star_df, superseding=edges)
        small_star_df = _with_min_neighbour(edges, "high").select(
            min_neighbour.alias("low"),
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
        )
        edges = scratch.store(small_star_df.distinct(), superseding=edges)
    return edges.select(high.alias("node"), low.alias("root"))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum smaller neighbour of the ``endpoint_col`` node (null if none)."""
    return lookup(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest"),
        endpoint_col,
        "left",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.unpivot([], ["low", "high"], "end", "node")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return nodes_df.filter(F.col("has_lower") & (F.col("links") > 1)).isEmpty()


def pagerank(
    undirected_edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return each ``node`` with its ``link_count`` and its weighted PageRank ``score``.

    ``undirected_edges`` lists each edge once, with ``low``, ``high`` and ``weight``. Every score is
    within the relative ``tolerance`` of the exact solution; see ``_compute_error_bound``.

    The graph is undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration
    applies. At a damping of 0.85, each iteration scales the error by 0.56 instead of 0.85.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    scratch = ScratchSpace(undirected_edges.sparkSession)
    both_directions = F.array(
        F.struct(F.col("low").alias("node"), F.col("high").alias("target")),
        F.struct(F.col("high").alias("node"), F.col("low").alias("target")),
    )
    edges = scratch.store(undirected_edges.select(F.inline(both_directions), "weight"))
    nodes_df = scratch.store(
        edges.groupBy("node").agg(
            F.count("*").alias("link_count"), F.sum("weight").alias("degree")
        )
    )
    node_count, mean_degree = nodes_df.agg(F.count("*"), F.avg("degree")).first()
    if not node_count:
        return nodes_df.select("node", "link_count", F.lit(0.0).alias("score"))

    # Zero-weight self-loops carry each node's own state through the join. Each iteration then reads
    # the state only once, so the query plan grows linearly with the number of iterations.
    self_loops_df = nodes_df.select(
        "node", F.col("node").alias("target"), F.lit(0).alias("weight")
    )
    # Ranks are scaled to a mean of 1. Mixing uniform and degree-based ranks gives a good estimate.
    initial_rank = 1 - damping + damping * F.col("degree") / mean_degree
    state_df = nodes_df.select(
        "node", "degree", initial_rank.alias("rank"), initial_rank.alias("earlier")
    )
    chebyshev_weights = _chebyshev_weights(damping)
    with _prepare_edge_join(union_all([edges, self_loops_df])) as join_edges:
        for _ in range(_MAX_PASSES):
            previous_state_df = state_df
            for chebyshev_weight in islice(chebyshev_weights, _ITERATIONS_PER_PASS):
                state_df = _compute_next_state(
                    join_edges(state_df), damping, chebyshev_weight
                )
            state_df = scratch.store(state_df, superseding=previous_state_df)
            if _compute_error_bound(state_df, damping) <= tolerance:
                scores_df = state_df.select(
                    "node", (F.col("earlier") / node_count).alias("score")
                )
                return nodes_df.select("node", "link_count").join(scores_df, "node")
    raise ArithmeticError(f"PageRank didn't reach a tolerance of {tolerance}.")


@contextmanager
def _prepare_edge_join(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node state to ``edges``, which are shuffled at most once."""
    if fits_broadcast(edges):
        yield lambda state_df: state_df.join(F.broadcast(edges), "node")
        return
    hot_keys = find_hot_keys(edges, "node")
    with kept_in_place(with_salt(edges, "node", hot_keys), "node") as cached_edges:
        yield lambda state_df: cached_edges.join(
            replicate_hot_keys(state_df, "node", hot_keys), ["node", SALT_COL]
        )


def _compute_next_state(
    messages_df: DataFrame, damping: float, chebyshev_weight: float
) -> DataFrame:
    is_self_loop = F.col("node") == F.col("target")
    aggregated_df = messages_df.groupBy("target").agg(
        F.sum(F.col("rank") * F.col("weight") / F.col("degree")).alias("inflow"),
        *[
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in _NODE_STATE_COLUMNS
        ],
    )
    unaccelerated_rank = 1 - damping + damping * F.col("inflow")
    return aggregated_df.select(
        F.col("target").alias("node"),
        "degree",
        (
            chebyshev_weight * unaccelerated_rank
            + (1 - chebyshev_weight) * F.col("earlier")
        ).alias("rank"),
        F.col("rank").alias("earlier"),
        (unaccelerated_rank - F.col("rank")).alias("residual"),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _compute_error_bound(state_df: DataFrame, damping: float) -> float:
    """Compute an upper bound on the relative error of all ``earlier`` ranks from their residuals.

    The PageRank solution operator maps a constant ``1 - damping`` to the exact ranks, maps
    ``(1 - damping) * degree`` to the degrees, and is monotone. Residuals within
    ``c * (1 - damping) * (1 + m * degree)`` thus imply errors within ``c * (exact + m * degree)``.
    With ``m`` as the minimum rank-to-degree ratio, that is at most ``c * (exact + rank)``.
    """
    min_ratio = state_df.agg(F.min(F.col("earlier") / F.col("degree"))).scalar()
    residual_scale = (1 - damping) * (
        1 + F.greatest(min_ratio, F.lit(0.0)) * F.col("degree")
    )
    max_residual = (
        state_df.select((F.abs("residual") / residual_scale).alias("c"))
        .agg(F.max("c"))
        .first()[0]
    )
    return 2 * max_residual / (1 - max_residual) if max_residual < 1 else float("inf")
