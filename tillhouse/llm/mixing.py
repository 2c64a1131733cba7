"""Mixing sources to target weights into shuffled shards, in DataFrame operations only.

Each source's documents are put in a random order and laid end to end, over and over, until they
reach the source's target. That stream is cut into blocks of equal length, and a document goes with
the block that holds its middle. ``splitting_tree`` deals each shard its own range of every source's
blocks, and each shard is shuffled on its own. All randomness comes from hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import words
from tillhouse.llm.frames import (
    KEY,
    document_key,
    deduplicate_by_key,
    restore_columns,
    workspace,
)
from tillhouse.llm.splitting_tree import assign_blocks_to_shards
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_window_columns, partition_by_range
from tillhouse.sources.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """How much to take, as a ``share`` of all words, and how to lay it out."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 1_000_000
    min_shards: int = 8
    seed: int = 0


def cyclic_weights(*cycle: float) -> WeightFunction:
    """Weigh sources by ``cycle``, over and over, in code point order with null last."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return lambda sources: sources.withColumn(
        "weight", F.lit(list(cycle))[turn % len(cycle)]
    )


def weights_from_table(weights: DataFrame) -> WeightFunction:
    """Weigh sources by a table that has each ``source`` once with its ``weight``."""
    return lambda sources: lookup(sources, weights, "source", "left", match_nulls=True)


def plan_mix(
    docs: DataFrame, weigh: WeightFunction, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's ``size`` in words, and the ``shards`` that get a copy of it.

    Its source's ``source_size`` and ``target`` come with it. ``weigh`` adds a ``weight`` to a table
    of the sources. Targets follow the weights, but stop at ``max_epochs`` times the source's size,
    with the excess shared among the others. Documents are taken whole, so a source meets its target
    to within half a document, and its documents are taken equally often, give or take one.

    A null or empty text has no words and is never taken; a long one is never cut. Null is a source
    like any other, and a source without a positive weight gets nothing. Rows equal in id, source
    and text are one document. An empty table gives no rows.
    """
    return _build_mix_plan(docs, weigh, recipe).drop(KEY)


def mix_sources(
    docs: DataFrame, weigh: WeightFunction, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix of ``plan_mix``: each row once per copy, with its ``epoch`` and ``shard``.

    A shard's rows lie in one partition, in shuffled order.
    """
    copies = _build_mix_plan(docs, weigh, recipe).select(
        KEY, F.posexplode("shards").alias("epoch", "shard")
    )
    shuffled = (
        deduplicate_by_key(docs, _key())
        .join(copies, KEY)
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(recipe.seed), KEY, "epoch"))
    )
    return restore_columns(shuffled, docs, "epoch", "shard")


def _key() -> Column:
    return document_key("source", "text")


def _build_mix_plan(
    docs: DataFrame, weigh: WeightFunction, recipe: MixConfig
) -> DataFrame:
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    with workspace(docs.sparkSession) as scratch:
        sized = scratch.store(
            docs.select(_key().alias(KEY), "doc_id", "source", size).distinct()
        )
        totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.store(weigh(totals))
        budget = recipe.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        quota = F.ceil(F.col("target") / recipe.block_words)
        quotas = _compute_source_targets(sources, budget, recipe.max_epochs).withColumn(
            "quota", quota
        )

        order = ["source", F.xxhash64(F.lit(recipe.seed), KEY), KEY]
        ranged = partition_by_range(sized, order, scratch)
        laid = with_window_columns(ranged, "source", sums={"end": F.col("size")})
        placed = scratch.store(
            lookup(laid, quotas, "source", skew_of=sized, match_nulls=True)
        )

        shards = max(int(budget // recipe.shard_words), recipe.min_shards)
        block = F.struct("source", "block").alias("of")
        dealt = scratch.store(
            assign_blocks_to_shards(quotas, shards, recipe.seed).select(block, "shard")
        )
        taken = _select_copies(placed, recipe, scratch).select(KEY, "epoch", block)
        # Consecutive blocks compress so well that their files' size would pass for a small table.
        copies = taken.join(dealt.hint("merge"), "of")
        by_epoch = F.sort_array(F.collect_list(F.struct("epoch", "shard")))
        homes = copies.groupBy(KEY).agg(by_epoch["shard"].alias("shards"))
        return materialize(
            placed.select(KEY, "doc_id", "source", "size", "source_size", "target")
            .join(homes, KEY, "left")
            .withColumn("shards", F.coalesce("shards", F.array().cast("array<long>")))
        )


def _select_copies(placed: DataFrame, recipe: MixConfig, scratch: Scratch) -> DataFrame:
    """Return the ``epoch`` and ``block`` of every copy that the mix takes.

    These are the copies that end within the target. The gap they leave is closed by whichever of
    the last epoch's other documents comes nearest to its length, unless none improves on it.
    """
    size, end, target, gap = map(F.col, ("size", "end", "target", "gap"))
    laid = (
        placed.filter(size > 0)
        .withColumn("epoch", F.explode(F.lit(list(range(recipe.max_epochs)))))
        .withColumn("end", F.col("epoch") * F.col("source_size") + end)
    )
    within = laid.filter(end <= target)
    beyond = laid.filter(end > target)
    gaps = beyond.select("source", "epoch", (target - end + size).alias("gap")).filter(
        gap > 0
    )
    closing = (
        lookup(
            beyond, scratch.store(gaps), "source", match_nulls=True, within=["epoch"]
        )
        .filter(size < 2 * gap)
        .groupBy("source", "epoch", (F.col("quota") - 1).alias("block"))
        .agg(F.min_by(KEY, F.struct(F.abs(size - gap), end)).alias(KEY))
    )
    blocked = within.withColumn("block", F.floor((end - size / 2) / recipe.block_words))
    return blocked.select(*closing.columns).unionByName(closing)


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that aren't full take up the budget."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    most = F.col("source_size") * max_epochs
    level, open_before = 0.0, None
    while True:
        is_open = (weight > 0) & (weight * level < most)
        n_open, open_weight, full_words = sources.agg(
            F.count_if(is_open),
            F.sum(F.when(is_open, weight)),
            F.sum(F.when((weight > 0) & ~is_open, most).otherwise(0)),
        ).first()
        if n_open in (0, open_before):
            target = F.least(weight * level, most).alias("target")
            return sources.select("source", "source_size", target)
        level = (budget - full_words) / open_weight
        open_before = n_open
