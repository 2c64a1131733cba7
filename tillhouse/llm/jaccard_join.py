"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

1. Collapse exact duplicates and partition the distinct texts into shards.
2. Look up the document frequency of each shard's shingles (``packed``). A shingle unique to one
   text cannot be in any intersection, so most texts are pruned here.
3. Compute token-combination signatures for the remaining texts (``prefix_signatures``).
4. Verify texts that share a signature exactly (``candidate_cells``) and find connected components.

Texts and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import GOLDEN_RATIO_64, RaggedArray, hash_words, mix64
from tillhouse.llm.candidate_cells import (
    get_cell_members,
    assign_cliques,
    is_weak,
    explode_memberships,
    mark_largest_class_settled,
    verify_cells,
)
from tillhouse.llm.frames import (
    KEY,
    document_key,
    deduplicate_by_key,
    restore_columns,
    workspace,
)
from tillhouse.llm.packed import (
    PART,
    SHARD,
    ShuffleRoute,
    pack_responses,
    group_by_shard,
    collapse_duplicates,
    get_distinct_keys,
    pack_by_partition,
    packed_row_schema,
    sum_counts_by_key,
    unpack_array,
)
from tillhouse.llm.prefix_signatures import CLASS_LEVELS, prefix_signatures
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import ScratchSpace, materialize

_SETS_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "copies": pa.int64(),
        "n_shingles": pa.int64(),
        "shared": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: Jaccard similarity of at least ``threshold`` over ``width``-word shingles.

    ``class_levels`` and ``block_tokens`` only tune performance and do not affect the results.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    class_levels: tuple[int, ...] = CLASS_LEVELS
    block_tokens: int = 400_000

    def __post_init__(self):
        is_exact = isinstance(self.threshold, Fraction)
        if self.width < 1 or not is_exact or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold a Fraction up to 1."
            )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Documents are compared by their distinct shingles after ASCII lowercasing; a text shorter than
    the shingle width is a single shingle. ``n_links`` counts the other rows that a row matches, and
    ``component_id`` is the lowest id in its connected component. Exact duplicates and close
    variants of a text are counted without pairwise comparison. Less similar variants are compared
    pairwise, distributed across tasks and without materializing the pairs.

    Null or blank texts never match, and long texts are not truncated. The threshold is inclusive.
    Duplicate rows match each other. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_documents(docs, similarity, count_links=True)
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each ``jaccard_join`` component.

    Links are not counted, so texts already known to be connected are not compared again. Runtime
    is therefore linear in the size of a large cluster of matching variants. Null and blank texts
    are all kept, except that rows with the same id and text are deduplicated.
    """
    duplicates = _cluster_documents(docs, similarity, count_links=False).where(
        F.col(KEY) != F.col("keeper")
    )
    distinct = deduplicate_by_key(docs, document_key("text"))
    return restore_columns(
        distinct.join(duplicates.select(KEY).distinct(), KEY, "anti"), docs
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    texts = docs.select(
        document_key("text").alias(KEY),
        "doc_id",
        F.xxhash64("text").alias("text_id"),
        "text",
    )
    with workspace(docs.sparkSession) as scratch:
        doc_metadata = scratch.store(
            texts.withColumn("bytes", F.octet_length("text")).drop("text")
        )
        route = ShuffleRoute.for_text(doc_metadata.agg(F.sum("bytes")).first()[0])
        sets = scratch.store(_build_signature_sets(texts, similarity, route))
        weak_flag = is_weak(similarity.threshold)
        candidates = sets.where(F.size("signatures") > 0).withColumn("weak", weak_flag)
        members = candidates.drop("signatures").join(
            get_cell_members(candidates, scratch), "text_id"
        )
        matches = _find_matches(
            explode_memberships(scratch.store(members)),
            similarity,
            count_links,
            scratch,
        )

        link_counts = matches.groupBy("text_id").agg(F.sum("links").alias("links"))
        is_empty = F.col("n_shingles") == 0
        n_links = F.when(is_empty, 0).otherwise(
            F.col("copies") - 1 + F.zeroifnull("links")
        )
        text_results = scratch.store(
            sets.join(link_counts, "text_id", "left")
            .join(_find_components(matches), "text_id", "left")
            .withColumns({"root": F.coalesce("root", "text_id"), "n_links": n_links})
            .select("text_id", "n_shingles", "n_links", "root")
        )
        doc_results = scratch.store(lookup(doc_metadata, text_results, "text_id"))
        min_doc = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", KEY)
        ).alias("first")
        representatives = scratch.store(
            doc_results.where(~is_empty).groupBy("root").agg(min_doc)
        )
        clustered = lookup(doc_results, representatives, "root", "left").withColumns(
            {
                "component_id": F.coalesce("first.doc_id", "doc_id"),
                "keeper": F.coalesce(f"first.{KEY}", KEY),
            }
        )
        return materialize(
            clustered.select(
                KEY, "doc_id", "n_shingles", "n_links", "component_id", "keeper"
            )
        )


def _find_matches(
    memberships: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    def verify(members: DataFrame) -> DataFrame:
        return verify_cells(
            members, similarity.threshold, similarity.block_tokens, scratch
        )

    n_blocks = F.ceil(F.sum("load") / similarity.block_tokens).alias("blocks")
    large_cells = scratch.store(
        memberships.groupBy("cell").agg(n_blocks).where("blocks > 2")
    )
    unlabelled = memberships.withColumns(
        {"settled": F.lit(False), "clique": F.lit(None).cast("long")}
    )
    if large_cells.isEmpty():
        return verify(unlabelled)
    if not count_links:
        return _find_spanning_links(unlabelled, large_cells, verify, scratch)

    large_cell_members = scratch.store(lookup(memberships, large_cells, "cell"))
    clique_members = scratch.store(
        assign_cliques(large_cell_members, similarity.threshold, scratch)
    )
    clique_totals = clique_members.groupBy("clique").agg(
        F.min("text_id").alias("root"), F.sum("copies").alias("all")
    )
    n_links = (F.col("all") - F.col("copies")).alias("links")
    clique_matches = lookup(clique_members, clique_totals, "clique").select(
        "text_id", "root", n_links
    )
    labelled = scratch.store(
        memberships.join(clique_members.drop("copies"), "text_id", "left")
    )
    return clique_matches.unionByName(
        verify(mark_largest_class_settled(labelled, "clique", scratch))
    )


def _find_spanning_links(
    memberships: DataFrame,
    large_cells: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    In a large cell, all members are first compared with one probe block, which merges most of them
    into one component. Only members outside that component are then compared with the whole cell.
    """
    is_probe = F.pmod(F.xxhash64("text_id"), F.coalesce("blocks", F.lit(1))) == 0
    probe_matches = verify(
        lookup(memberships, large_cells, "cell", "left").withColumn(
            "settled", ~is_probe
        )
    )
    labelled = lookup(memberships, large_cells, "cell").join(
        _find_components(probe_matches), "text_id", "left"
    )
    return probe_matches.unionByName(
        verify(mark_largest_class_settled(scratch.store(labelled), "root", scratch))
    )


def _find_components(matches: DataFrame) -> DataFrame:
    endpoints = F.least("text_id", "root").alias("low"), F.greatest(
        "text_id", "root"
    ).alias("high")
    edges = matches.where("text_id != root").select(*endpoints).distinct()
    return connected_components(edges).toDF("text_id", "root")


def _build_signature_sets(
    texts: DataFrame, similarity: SimilarityConfig, route: ShuffleRoute
) -> DataFrame:
    """Return one row per distinct text, with ``shared`` shingles and signatures for candidates."""

    def pack_requests(
        shingles: np.ndarray, counts: np.ndarray, n_partitions: int, sender: int
    ) -> pa.Table:
        # 32-bit keys suffice within a partition: a collision can only overestimate a frequency.
        keys = shingles.astype(np.uint32) if n_partitions == route.parts else shingles
        return pack_by_partition(
            shingles, n_partitions, sender, keys=keys, counts=counts
        )

    def build_requests(shard: pa.Table) -> pa.Table:
        distinct = collapse_duplicates(shard, "text_id")
        shingles, sets = _build_shingle_sets(
            distinct["text"].combine_chunks(), similarity.width
        )
        counts = np.bincount(sets.values, minlength=len(shingles)).astype(np.uint32)
        return pack_requests(shingles, counts, route.fan, shard[SHARD][0].as_py())

    def forward_requests(
        requests: pa.Table, n_partitions: int, sender: int
    ) -> pa.Table:
        shingles, totals, _ = sum_counts_by_key(requests)
        return pack_requests(shingles, totals, n_partitions, sender)

    def build_responses(requests: pa.Table) -> pa.Table:
        _, totals, index = sum_counts_by_key(requests)
        return pack_responses(
            requests, levels=np.frexp(totals)[1].astype(np.uint8)[index]
        )

    def respond_by_partition(requests: DataFrame) -> DataFrame:
        return requests.groupBy(PART).applyInArrow(
            build_responses, packed_row_schema("levels")
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, index = get_distinct_keys(requests)
        return pack_responses(
            requests, levels=_decode_frequency_levels(responses)[index]
        )

    def compute_shard_signatures(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_signatures(
            collapse_duplicates(shard, "text_id"),
            _decode_frequency_levels(responses),
            similarity,
        )

    shards = group_by_shard(texts.select("text_id", "text"), "text_id", route.parts)
    requests = shards.applyInArrow(build_requests, packed_row_schema("keys", "counts"))
    responses = route.ask(
        requests, forward_requests, respond_by_partition, relay_responses
    )
    return shards.cogroup(responses.groupBy(SHARD)).applyInArrow(
        compute_shard_signatures, from_arrow_schema(_SETS_SCHEMA)
    )


def _decode_frequency_levels(responses: pa.Table) -> np.ndarray:
    """Return the bit length of each shingle's document frequency, in shingle order."""
    return unpack_array(responses.sort_by(PART)["levels"], np.uint8)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct shingle hashes, and each text's set as indices into them."""
    words = hash_words(texts)
    positions = words.places()
    remaining = np.repeat(words.sizes(), words.sizes()) - positions
    hashes = words.values.copy()
    for offset in range(1, width):
        extended_hashes = hashes[:-offset] * GOLDEN_RATIO_64 + words.values[offset:]
        np.copyto(hashes[:-offset], extended_hashes, where=remaining[:-offset] > offset)
    is_shingle = (remaining >= width) | (positions == 0)
    shingles, index = np.unique(mix64(hashes[is_shingle]), return_inverse=True)
    entries = np.sort(words.owners()[is_shingle] << 32 | index)
    entries = entries[np.diff(entries, prepend=-1) != 0]
    bounds = entries.searchsorted(np.arange(len(texts) + 1) << 32)
    return shingles, RaggedArray(entries & 0xFFFFFFFF, bounds)


def _compute_signatures(
    texts: pa.Table, levels: np.ndarray, similarity: SimilarityConfig
) -> pa.Table:
    shingles, sets = _build_shingle_sets(
        texts["text"].combine_chunks(), similarity.width
    )
    sizes = sets.sizes()
    n_shared = sets.sums(levels[sets.values] > 1)
    threshold = similarity.threshold
    is_candidate = (threshold.denominator * n_shared >= threshold.numerator * sizes) & (
        sizes > 0
    )
    shared = [None] * len(sizes)
    signatures = [[]] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        indices = sets.values[sets.bounds[row] : sets.bounds[row + 1]]
        indices = indices[levels[indices] > 1]
        shared[row] = shingles[indices].tobytes()
        signatures[row] = prefix_signatures(
            shingles[indices],
            levels[indices],
            int(sizes[row]),
            threshold,
            similarity.class_levels,
        )
    return pa.table(
        [texts["text_id"], texts["copies"], sizes, shared, signatures],
        schema=_SETS_SCHEMA,
    )
