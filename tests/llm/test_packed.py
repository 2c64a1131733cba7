"""Test that shuffle routes bound group sizes regardless of how many shards share a key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillhouse.llm.batches import mix64
from tillhouse.llm.packed import (
    MAX_FAN,
    PART,
    ShuffleRoute,
    pack_by_partition,
    compute_shard_count,
    sum_counts_by_key,
)


@pytest.mark.parametrize(
    ("text_bytes", "hops"),
    [(None, 1), (30 * 10**9, 1), (10**11, 2), (10**14, 2), (10**16, 3)],
)
def test_route_bounds_fan_out_and_partition_count(text_bytes, hops):
    route = ShuffleRoute.for_text(text_bytes)
    min_partitions = compute_shard_count(text_bytes)
    assert route.hops == hops
    assert route.fan <= MAX_FAN
    assert min_partitions <= route.parts <= 1.03 * min_partitions


def test_hot_keys_are_aggregated_with_bounded_fan_in_and_exact_counts(spark):
    def combine_and_repack(rows, num_partitions, sender):
        keys, counts, _ = sum_counts_by_key(rows)
        return pack_by_partition(keys, num_partitions, sender, keys=keys, counts=counts)

    route = ShuffleRoute(fan=3, hops=3)
    max_count = 2**32 - 1
    keys = np.sort(mix64(np.arange(500, dtype=np.uint64)))
    counts = np.full(500, max_count, np.uint32)
    shard_tables = [
        pack_by_partition(keys, route.fan, shard, keys=keys, counts=counts)
        for shard in range(27)
    ]
    shuffled_table = route.deliver(
        spark.createDataFrame(pa.concat_tables(shard_tables)), combine_and_repack
    ).toArrow()

    assert set(pc.value_counts(shuffled_table[PART]).field("counts").to_pylist()) == {
        route.fan
    }
    actual_keys, totals, _ = sum_counts_by_key(shuffled_table)
    assert actual_keys.tolist() == keys.tolist()
    assert set(totals) == {27 * max_count}
