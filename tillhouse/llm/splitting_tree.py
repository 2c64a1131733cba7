"""Random assignment of exact block quotas to shards using only Spark SQL expressions.

The root of a binary tree holds every source's quota. Each node samples exactly enough blocks to
fill its left child's shards, without replacement (a multivariate hypergeometric draw). The leaves
therefore have the same distribution as a random permutation of all blocks split into shards, but no
individual blocks are processed and the nodes at each level are split independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import bind_once

# Number of tree levels between repartitions, so that no single task expands a large subtree.
_LEVELS_PER_STAGE = 5


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each ``block`` (0 to ``quota`` - 1) of each ``source``.

    Shard sizes differ by at most one block. Each node stores one block range per source it contains.
    """
    block_range = F.struct(
        "source", F.lit(0).cast("long").alias("first"), F.col("quota").alias("count")
    )
    nodes = quotas.filter("quota > 0").agg(
        F.sum("quota").alias("total"),
        F.lit(0).cast("long").alias("low"),
        F.lit(n_shards).cast("long").alias("high"),
        F.sort_array(F.collect_list(block_range)).alias("stocks"),
    )
    children = F.inline(_children(n_shards, seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select("total", children).filter("low < high")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("low")
    blocks = F.sequence("first", F.col("first") + F.col("count") - 1)
    leaves = nodes.select(F.col("low").alias("shard"), F.inline("stocks"))
    return leaves.select("source", F.explode(blocks).alias("block"), "shard")


def sample_hypergeometric(
    successes: Column,
    population: Column,
    draws: Column,
    uniform: Callable[[Column], Column],
) -> Column:
    """Sample the success count in ``draws`` draws from ``population`` items with ``successes`` successes.

    Uses weighted reservoir sampling over the outcomes, which only requires the ratio of consecutive
    probabilities. ``uniform`` returns a random number for each outcome. By Hoeffding's bound, the
    outcomes outside the scanned range have a total probability below 1e-21.
    """
    mean = successes * (draws / population)
    margin = 5 * F.sqrt(F.least(successes, draws))
    min_outcome = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - margin)
    )
    max_outcome = F.least(successes, draws, F.ceil(mean + margin))

    def update_sample(acc: Column, outcome: Column) -> Column:
        pmf_ratio = outcome / (successes - outcome + 1)
        pmf_ratio *= (population - successes - draws + outcome) / (draws - outcome + 1)
        inverse_prob = 1 + acc["odds"] * pmf_ratio
        sample = F.when(uniform(outcome) * inverse_prob < 1, outcome).otherwise(
            acc["pick"]
        )
        return F.struct(inverse_prob.alias("odds"), sample.alias("pick"))

    initial_state = F.struct(F.lit(0.0).alias("odds"), min_outcome.alias("pick"))
    return F.aggregate(
        F.sequence(min_outcome, max_outcome), initial_state, update_sample
    )["pick"]


def _children(n_shards: int, seed: int) -> Column:
    """Split the node covering shards ``low`` to ``high`` into two child nodes.

    Each source is sampled conditionally on the preceding sources.
    """
    low = F.col("low")
    high = F.col("high")
    block_ranges = F.col("stocks")
    middle = F.shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return F.call_function("div", F.col("total") * shard, F.lit(n_shards))

    def build_state(population: Column, draws: Column, left_counts: Column) -> Column:
        return F.struct(
            population.alias("total"), draws.alias("draws"), left_counts.alias("drawn")
        )

    def sample_source(acc: Column, block_range: Column) -> Column:
        def uniform(outcome: Column) -> Column:
            bits = F.xxhash64(F.lit(seed), low, high, F.size(acc["drawn"]), outcome)
            return F.shiftrightunsigned(bits, 11) / 2**53

        def update_state(count: Column) -> Column:
            left_counts = F.array_append(acc["drawn"], count)
            return build_state(
                acc["total"] - block_range["count"], acc["draws"] - count, left_counts
            )

        return bind_once(
            sample_hypergeometric(
                block_range["count"], acc["total"], acc["draws"], uniform
            ),
            update_state,
        )

    def build_child(start: Column, end: Column, child_ranges: Column) -> Column:
        non_empty_ranges = F.filter(
            child_ranges, lambda block_range: block_range["count"] > 0
        )
        return F.struct(
            start.alias("low"), end.alias("high"), non_empty_ranges.alias("stocks")
        )

    def slice_range(block_range: Column, offset: Column, count: Column) -> Column:
        first = block_range["first"] + offset
        return F.struct(
            block_range["source"].alias("source"),
            first.alias("first"),
            count.alias("count"),
        )

    def split_node(left_counts: Column) -> Column:
        left = F.zip_with(
            block_ranges, left_counts, lambda r, n: slice_range(r, F.lit(0), n)
        )
        right = F.zip_with(
            block_ranges, left_counts, lambda r, n: slice_range(r, n, r["count"] - n)
        )
        return F.array(build_child(low, middle, left), build_child(middle, high, right))

    node_size, left_size = (
        count_blocks_before(end) - count_blocks_before(low) for end in (high, middle)
    )
    initial_state = build_state(node_size, left_size, F.array().cast("array<long>"))
    return bind_once(
        F.aggregate(block_ranges, initial_state, sample_source)["drawn"], split_node
    )
