"""NumPy helpers for processing Arrow text batches on executors in bounded-size chunks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.expressions import WHITE_SPACE

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Words up to this length use vectorized hashing, eight bytes at a time; longer words use a loop.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length numeric rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.sizes())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.bincount(self.owners(), weights, len(self.bounds) - 1)
        return totals.astype(np.float64 if weights.dtype.kind == "f" else np.int64)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts that exceed ``chunk_bytes`` by at most one text."""
    starts = bounds_of(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def map_text_chunks(
    text: Column,
    func: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct per text. ``func`` maps a chunk of texts to one array per schema field."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield pa.record_batch(
                    list(func(texts[chunk])), schema=schema
                ).to_struct_array()

    return F.arrow_udf(process_batches, from_arrow_schema(schema))(
        F.make_valid_utf8(text)
    )


def encode_utf8(texts: pa.Array, before: str = "", after: str = "") -> RaggedArray:
    """Encode each text as UTF-8 with prefix ``before`` and suffix ``after``. Nulls count as empty."""
    padded = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def hash_words(texts: pa.Array, separators: str = WHITE_SPACE) -> RaggedArray:
    """Split on ASCII ``separators``, lowercase A to Z and return a 64-bit hash of each word."""
    encoded = encode_utf8(texts, after=" ")
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = encoded.values.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    for idx in pending:
        hashes[idx] = xxhash.xxh64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return RaggedArray(hashes, np.searchsorted(starts, encoded.bounds))
