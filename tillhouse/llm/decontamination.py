"""Detect benchmark contamination in training texts with spaced seeds, allowing word substitutions.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and
Li, 2002). The masks guarantee that at least one seed skips every substituted word in a passage.
Training seeds are joined to benchmark seeds, and the context tokens around each hit are compared.
A Bloom filter of the benchmark seeds drops nearly all non-matching seeds before the shuffle. Each
seed carries its own context, so the training texts are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import bloom
from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_words,
    mix64,
    iter_chunk_slices,
)
from tillhouse.llm.expressions import WHITE_SPACE
from tillhouse.llm.frames import (
    KEY,
    document_key,
    join_results,
    anti_join_by_key,
    workspace,
)
from tillhouse.llm.packed import pack_array, unpack_array
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# The Bloom filter is capped at 32 MiB. Past that, more false positives reach the join.
_FILTER_WORDS_PER_SEED = 4
_MAX_FILTER_WORDS = 1 << 22

_SEED_FIELDS = "seed long, place long, n_tokens long, around binary"


@dataclass(frozen=True)
class OverlapConfig:
    """Leak criteria: ``window`` tokens of a benchmark item with up to ``substitutions`` mismatches.

    Shorter items must match exactly and in full. Items below ``min_tokens`` are ignored because
    they would match by chance. Raises ``ValueError`` if ``masks`` could miss a leak.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self):
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        is_lossless = min(map(len, self.masks)) <= self.min_tokens and all(
            any(placement.isdisjoint(substituted) for placement in placements)
            for substituted in combinations(range(self.window), self.substitutions)
        )
        if not is_lossless:
            raise ValueError("These masks can miss an overlap of the given length.")

    @property
    def reach(self) -> np.ndarray:
        """Token offsets, relative to a seed's start, that a window containing it can cover."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``leaks`` (the passages each text shares with ``benchmark``) and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are lowercased and tokenized on
    whitespace and ASCII punctuation. Each leak holds the ``item_id`` and its zero-based ``start``
    and exclusive ``end`` token offsets in the document. All matching items are listed.

    Null or empty texts on either side never match, and long texts are not truncated. Null ids are
    preserved, and duplicate rows get identical results. Empty input returns no rows, and an empty
    benchmark produces no leaks.
    """
    leaks = _find_leaks(docs, benchmark, config).withColumn("contaminated", F.lit(True))
    no_leaks = F.array().cast(leaks.schema["leaks"].dataType)
    return join_results(
        docs, document_key("text"), leaks, leaks=no_leaks, contaminated=F.lit(False)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    return anti_join_by_key(
        docs, document_key("text"), _find_leaks(docs, benchmark, config)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        benchmark_seeds = scratch.store(
            _extract_seeds(benchmark.select("item_id", "text").distinct(), config)
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_seed_bloom_filter(benchmark_seeds)
        )
        texts = docs.select(document_key("text").alias(KEY), "text")
        candidate_seeds = scratch.store(_extract_seeds(texts, config, bloom_filter))
        bloom_filter.unpersist()

        occurrence = F.struct("item_id", "place", "n_tokens", "around").alias("use")
        hits = lookup(
            candidate_seeds, benchmark_seeds.select("seed", occurrence), "seed"
        )

        def verify_hits(
            doc_context: pa.Array, item_context: pa.Array, item_lengths: pa.Array
        ) -> pa.Array:
            return _compute_match_extents(
                doc_context, item_context, item_lengths.to_numpy(), config
            )

        extent = F.arrow_udf(verify_hits, "start long, end long")(
            "around", "use.around", "use.n_tokens"
        )
        position = F.col("place")
        # Hits from the same passage share a diagonal: the same offset between document and item.
        passages = (
            hits.withColumn("extent", F.explode(F.array(extent)))
            .filter(F.col("extent.start") < F.col("extent.end"))
            .groupBy(KEY, "use.item_id", position - F.col("use.place"))
            .agg(
                F.min(position + F.col("extent.start")).alias("start"),
                F.max(position + F.col("extent.end")).alias("end"),
            )
        )
        leaks = F.sort_array(F.collect_set(F.struct("item_id", "start", "end")))
        return materialize(passages.groupBy(KEY).agg(leaks.alias("leaks")))


def _extract_seeds(
    texts: DataFrame, config: OverlapConfig, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return each text's seeds, keyed by its first column and pruned by ``bloom_filter`` if set."""
    id_field = texts.schema[0]
    id_column = id_field.name

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                lowercased = pc.utf8_lower(batch["text"][chunk])
                tokens = hash_words(lowercased, WHITE_SPACE + string.punctuation)
                for mask in config.masks:
                    rows, fields = _compute_masked_seeds(
                        tokens, mask, config, bloom_filter and bloom_filter.value
                    )
                    yield pa.record_batch(
                        {id_column: batch[0][chunk].take(rows), **fields}
                    )

    sanitized = texts.withColumn("text", F.make_valid_utf8("text"))
    return sanitized.mapInArrow(
        extract, StructType([id_field, *StructType.fromDDL(_SEED_FIELDS)])
    )


def _compute_masked_seeds(
    tokens: RaggedArray,
    mask: str,
    config: OverlapConfig,
    bloom_filter: np.ndarray | None,
) -> tuple[np.ndarray, dict]:
    """Return each seed's row index and fields. ``around`` is zero-padded outside the text."""
    count = max(len(tokens.values) - len(mask) + 1, 0)
    seeds = np.full(count, int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= GOLDEN_RATIO_64
        seeds += tokens.values[offset : offset + count]
    seeds = mix64(seeds)
    starts = np.arange(count)
    if bloom_filter is not None:
        starts = bloom.members(
            bloom_filter[bloom.get_word_indices(seeds, len(bloom_filter))], seeds
        )

    rows = tokens.bounds.searchsorted(starts, "right") - 1
    is_valid = starts + len(mask) <= tokens.bounds[rows + 1]
    is_valid &= tokens.sizes()[rows] >= config.min_tokens
    starts, rows = starts[is_valid], rows[is_valid]
    text_starts = tokens.bounds[rows]
    text_ends = tokens.bounds[rows + 1]
    context_indices = starts[:, None] + config.reach
    in_bounds = (text_starts[:, None] <= context_indices) & (
        context_indices < text_ends[:, None]
    )
    context = (tokens.values.take(context_indices, mode="clip") | 1).astype(
        np.uint32
    ) * in_bounds
    return rows, {
        "seed": seeds[starts].view(np.int64),
        "place": starts - text_starts,
        "n_tokens": text_ends - text_starts,
        "around": pack_array(context, np.full(len(starts), len(config.reach))),
    }


def _build_seed_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    n_words = min(
        _FILTER_WORDS_PER_SEED * benchmark_seeds.count() + 1, _MAX_FILTER_WORDS
    )

    def to_filter_entries(seeds: pa.Array) -> pa.Array:
        keys = seeds.to_numpy().view(np.uint64)
        columns = [
            bloom.get_word_indices(keys, n_words),
            bloom.get_bit_masks(keys).view(np.int64),
        ]
        return pa.StructArray.from_arrays(columns, ["word", "bits"])

    entries = benchmark_seeds.select(
        F.arrow_udf(to_filter_entries, "word long, bits long")("seed").alias("entry")
    )
    nonzero_words = (
        entries.groupBy("entry.word")
        .agg(F.bit_or("entry.bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _compute_match_extents(
    doc_context: pa.Array,
    item_context: pa.Array,
    item_lengths: np.ndarray,
    config: OverlapConfig,
) -> pa.Array:
    """Return the matched span as offsets from each hit, with ``start >= end`` if none matches."""
    offsets = config.reach
    doc_tokens, item_tokens = (
        unpack_array(context, np.uint32).reshape(-1, len(offsets))
        for context in (doc_context, item_context)
    )
    in_bounds = (doc_tokens != 0) & (item_tokens != 0)
    is_equal = in_bounds & (doc_tokens == item_tokens)
    width = np.minimum(item_lengths, config.window)
    min_matches = width - config.substitutions * (width == config.window)
    covered = np.zeros_like(is_equal)
    for window_start in offsets[offsets <= 0]:
        window = (window_start <= offsets) & (offsets < window_start + width[:, None])
        is_match = ((window & in_bounds).sum(axis=1) == width) & (
            (window & is_equal).sum(axis=1) >= min_matches
        )
        covered |= window & is_equal & is_match[:, None]
    start = np.where(covered, offsets, offsets[-1] + 1).min(axis=1)
    end = np.where(covered, offsets + 1, offsets[0]).max(axis=1)
    return pa.StructArray.from_arrays([start, end], ["start", "end"])
