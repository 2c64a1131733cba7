"""Shuffling of hashed keys as packed arrays, for counts with one entry per word in the corpus.

One row per key would cost many times the size of the key itself. Instead, each task sorts its
distinct keys, range-partitions them, and emits one row per partition. Lookup responses preserve
request order, so they don't need to include the keys.

With millions of shards and partitions, each row would hold a single key, and the partition of a hot
key would receive rows from every shard. Keys from a large corpus therefore pass through intermediate
relays. Each relay receives a wide key range from a bounded number of senders, merges duplicate keys,
and splits the range into narrower partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

SHARD = "shard"
PART = "part"
_RELAY = "relay"

# Bytes of text per shard, sized so that its keys (about one per word) fit in worker memory.
SHARD_BYTES = 4 << 20

# Maximum fan-in (senders per group). One hop supports 32 GiB of text, and two support 256 TiB.
MAX_FAN = 8192

# Merges and repartitions a relay's input. Called with (rows, n_partitions, sender_id).
Forward = Callable[[pa.Table, int, int], pa.Table]


@dataclass(frozen=True)
class ShuffleRoute:
    """A route from shards to partitions: ``hops`` shuffles, each splitting a key range ``fan`` ways.

    Shards split their keys into ``fan`` ranges. With a single hop, these are the final partitions.
    """

    fan: int
    hops: int

    @classmethod
    def for_text(cls, text_bytes: int | None) -> ShuffleRoute:
        """Return the shortest route with enough partitions for ``text_bytes`` of text."""
        min_partitions = compute_shard_count(text_bytes)
        hops = next(hops for hops in count(1) if MAX_FAN**hops >= min_partitions)
        return cls(next(fan for fan in count(1) if fan**hops >= min_partitions), hops)

    @property
    def parts(self) -> int:
        """The number of partitions after the last hop."""
        return self.fan**self.hops

    def deliver(self, rows: DataFrame, forward_fn: Forward) -> DataFrame:
        """Route ``pack_by_partition`` rows through the relays and return the last hop's rows."""
        return self._legs(rows, forward_fn)[-1]

    def ask(
        self,
        requests: DataFrame,
        forward_fn: Forward,
        lookup_fn: Callable[[DataFrame], DataFrame],
        respond_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Route ``requests`` to the partitions, apply ``lookup_fn``, and route the responses back.

        ``respond_fn`` builds the responses to a relay's incoming requests from the responses to
        the requests it forwarded.
        """
        *relay_inputs, final_requests = self._legs(requests, forward_fn)
        responses = lookup_fn(final_requests)
        for hop_requests in reversed(relay_inputs):
            hop_responses = responses.withColumn(
                "range", F.expr(f"{PART} div {self.fan}")
            )
            cogrouped = self._by_relay(hop_requests).cogroup(
                hop_responses.groupBy(SHARD, "range")
            )
            responses = cogrouped.applyInArrow(respond_fn, responses.schema)
        return responses

    def _legs(self, rows: DataFrame, forward_fn: Forward) -> list[DataFrame]:
        hop_inputs = [rows]
        for hop in range(2, self.hops + 1):
            hop_inputs.append(
                self._forwarded(hop_inputs[-1], forward_fn, self.fan**hop)
            )
        return hop_inputs

    def _forwarded(
        self, rows: DataFrame, forward_fn: Forward, n_partitions: int
    ) -> DataFrame:
        def forward_group(group: pa.Table) -> pa.Table:
            return forward_fn(group, n_partitions, group[_RELAY][0].as_py())

        return self._by_relay(rows).applyInArrow(forward_group, rows.schema)

    def _by_relay(self, rows: DataFrame) -> GroupedData:
        return rows.withColumn(_RELAY, F.expr(f"{SHARD} div {self.fan}")).groupBy(
            _RELAY, PART
        )


def compute_shard_count(text_bytes: int | None) -> int:
    """Return the number of shards needed for ``text_bytes`` of text."""
    return (text_bytes or 0) // SHARD_BYTES + 1


def group_by_shard(rows: DataFrame, hash_col: str, n_shards: int) -> GroupedData:
    """Group rows into shards by ``hash_col``, a hash of the whole row, adding a ``copies`` count.

    Duplicates within a batch are collapsed before the shuffle so that they don't skew a shard.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from collapse_duplicates(pa.table(batch), hash_col).to_batches()

    with_counts = rows.withColumn("copies", F.lit(1).cast("long"))
    collapsed = with_counts.mapInArrow(collapse_batches, with_counts.schema)
    return collapsed.withColumn(SHARD, F.pmod(hash_col, F.lit(n_shards))).groupBy(SHARD)


def collapse_duplicates(rows: pa.Table, hash_col: str) -> pa.Table:
    """Deduplicate rows by ``hash_col``, summing their ``copies``."""
    _, first_indices, inverse = np.unique(
        rows[hash_col].to_numpy(), return_index=True, return_inverse=True
    )
    copies = np.bincount(inverse, rows["copies"].to_numpy()).astype(np.int64)
    field_index = rows.schema.get_field_index("copies")
    return rows.take(first_indices).set_column(
        field_index, rows.field(field_index), [copies]
    )


def get_partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the partition ID of each unsigned 64-bit key. IDs are non-decreasing in key order."""
    return ((keys >> 32) * n_partitions >> 32).astype(np.int64)


def pack_by_partition(
    keys: np.ndarray, n_partitions: int, shard_id: int, /, **columns: np.ndarray
) -> pa.Table:
    """Pack ``columns``, which are aligned with the sorted ``keys``, into one row per partition."""
    partition_ids, sizes = np.unique(
        get_partition_ids(keys, n_partitions), return_counts=True
    )
    arrays = {name: pack_array(values, sizes) for name, values in columns.items()}
    return pa.table(
        {
            SHARD: np.full(len(partition_ids), shard_id),
            PART: partition_ids,
            "size": sizes,
            **arrays,
        }
    )


def packed_row_schema(*columns: str) -> str:
    """Return the Spark schema of ``pack_by_partition`` or ``pack_responses`` rows with ``columns``."""
    return ", ".join(
        [f"{SHARD} long, {PART} long, size long", *(f"{c} binary" for c in columns)]
    )


def pack_responses(requests: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Pack ``columns``, which have one value per requested key, into one response per request."""
    sizes = requests["size"].to_numpy()
    arrays = {name: pack_array(values, sizes) for name, values in columns.items()}
    return pa.table(
        {SHARD: requests[SHARD], PART: requests[PART], "size": sizes, **arrays}
    )


def pack_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive slices of ``values``, with the given ``sizes``, into a binary array."""
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack_array(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Deserialize a ``pack_array`` column into one flat array of dtype ``kind``, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def get_distinct_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` of ``pack_by_partition`` rows and the inverse indices."""
    return np.unique(_unpack_per_key_values(rows, "keys"), return_inverse=True)


def sum_counts_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys``, their summed ``counts``, and the inverse indices."""
    keys, inverse = get_distinct_keys(rows)
    return (
        keys,
        np.bincount(inverse, _unpack_per_key_values(rows, "counts"), len(keys)).astype(
            np.int64
        ),
        inverse,
    )


def _unpack_per_key_values(rows: pa.Table, column: str) -> np.ndarray:
    """Unpack one unsigned integer per key, inferring its width from the payload size."""
    data = unpack_array(rows[column], np.uint8)
    return data.view(f"u{len(data) // rows['size'].to_numpy().sum()}")
