"""Test the splitting tree's sampling distribution and the mix's per-source target sizes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.mixing import (
    MixConfig,
    cyclic_weights,
    weights_from_table,
    mix_sources,
    plan_mix,
)
from tillhouse.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric

SMALL_BLOCKS = MixConfig(block_words=25)


def make_corpus() -> list[tuple]:
    counts = {"Z": 300, "a": 4, "b": 30, "é": 100, None: 66}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, generate_text(n, 5 if n % 2 else 15), "en", source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "marked, total, draws", [(7, 20, 12), (400_000, 1_000_000, 500)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, draws):
    def sample_uniform(outcome):
        return F.shiftrightunsigned(F.xxhash64("id", outcome), 11) / 2**53

    trials = 10_000
    sizes = [F.lit(size).cast("long") for size in (marked, total, draws)]
    samples_df = spark.range(trials).select(
        sample_hypergeometric(*sizes, sample_uniform)
    )
    observed = Counter(row[0] for row in samples_df.collect())
    for outcome in range(min(marked, draws) + 1):
        num_combinations = math.comb(marked, outcome) * math.comb(
            total - marked, draws - outcome
        )
        expected = trials * num_combinations / math.comb(total, draws)
        assert abs(observed[outcome] - expected) <= 4.5 * math.sqrt(expected) + 1


@pytest.mark.parametrize("shards", [1, 37])
def test_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {"a": 3000, "b": 700, "c": 1, "d": 0, None: 50}
    table = pa.table({"source": list(quotas), "quota": list(quotas.values())})
    assignments = assign_blocks_to_shards(
        spark.createDataFrame(table), shards, seed=0
    ).collect()
    blocks = Counter((row.source, row.block) for row in assignments)
    assert blocks == Counter(
        (source, n) for source, quota in quotas.items() for n in range(quota)
    )
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    source_b_counts = Counter(row.shard for row in assignments if row.source == "b")
    assert all(
        abs(source_b_counts[shard] - 700 / shards) < 16 for shard in range(shards)
    )


def test_redistributes_excess_quota_from_capped_sources(spark):
    docs = documents(spark, make_corpus())
    plan = collect_sorted_rows(plan_mix(docs, cyclic_weights(1, 2, 3), SMALL_BLOCKS))
    # "a" and "b" hit their caps immediately. Redistributing their excess caps the null source,
    # whose excess is redistributed in turn.
    targets = {"Z": 1000, "a": 120, "b": 900, "é": 1000, None: 1980}
    sampled_words = Counter()
    copy_counts = defaultdict(set)
    for _, source, size, _, target, shards in plan:
        assert target == pytest.approx(targets[source])
        sampled_words[source] += size * len(shards)
        copy_counts[source].add(len(shards))
    assert all(
        abs(sampled_words[source] - target) <= 7.5 for source, target in targets.items()
    )
    assert copy_counts == {"Z": {0, 1}, "a": {3}, "b": {3}, "é": {1}, None: {3}}
    assert (
        collect_sorted_rows(
            plan_mix(docs.repartition(5), cyclic_weights(1, 2, 3), SMALL_BLOCKS)
        )
        == plan
    )


def test_mix_matches_plan_with_edge_case_rows(spark):
    docs = documents(spark, make_corpus() + make_edge_case_rows(), clashing=True)
    weights = pa.table(
        {"source": ["Z", "web", "books", None, "a"], "weight": [1, 1, 90, 1, None]}
    )
    weight_fn = weights_from_table(spark.createDataFrame(weights))
    plan = plan_mix(docs, weight_fn, SMALL_BLOCKS).collect()
    assert len(plan) == len(set(make_corpus() + make_edge_case_rows()))
    assert not any(
        row.shards for row in plan if row.source in ("a", "b") or not row.size
    )

    mixed_df = mix_sources(docs, weight_fn, SMALL_BLOCKS)
    rows = mixed_df.collect()
    assert Counter(
        (row.doc_id, len(split_words(row.text)), row.epoch, row.shard) for row in rows
    ) == (
        Counter(
            (row.doc_id, row.size, *epoch_shard)
            for row in plan
            for epoch_shard in enumerate(row.shards)
        )
    )
    first_shard_sources = [row.source for row in rows if row.shard == 0]
    assert sum(
        a != b for a, b in zip(first_shard_sources, first_shard_sources[1:])
    ) > len(set(first_shard_sources))
    assert_extra_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), cyclic_weights(1)).collect() == []
