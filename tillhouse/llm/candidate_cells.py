"""Similarity join candidate verification in bounded-size tiles, without materializing pairs.

Sets that share a signature are assigned to the cell of the set with the most signatures (the
anchor). Each set is therefore shuffled once per cell instead of once per signature or candidate
pair, and every similar pair shares at least one cell. Large cells are split into blocks, and each
task compares two blocks (a tile) by matrix multiplication, emitting only a match count and a
component for each set. Members of a large cell that are already known to be similar, connected or
dissimilar are marked ``settled`` and are not compared with each other.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import RaggedArray, bounds_of
from tillhouse.llm.packed import unpack_array
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import ScratchSpace

# Minimum load a set adds to a block, which bounds the dimensions of a tile's matrices.
_MIN_MEMBER_LOAD = 512
_MATRIX_COLUMNS = 2048

# A cell ID packs the anchor's signature count, followed by this many low bits of the anchor's ID.
_ANCHOR_BITS = 40

_WEAK_LABEL = -1

_MEMBER_FIELDS = ("text_id", "copies", "n_shingles", "shared", "cells", "clique")
_MATCH_SCHEMA = "text_id long, root long, links long"


def is_weak(threshold: Fraction) -> Column:
    """Return whether a set shares too few shingles to match any set of equal or larger size.

    Two weak sets therefore never match, e.g. pages that add some unique text to the same template.
    """
    min_overlap = 2 * threshold / (1 + threshold)
    n_shared = F.length("shared").cast("long") / 8
    return min_overlap.denominator * n_shared < min_overlap.numerator * F.col(
        "n_shingles"
    )


def get_cell_members(sets_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``text_id`` that shares one of its ``signatures``, with its ``cells``."""
    cell_id = F.shiftleft(F.size("signatures").cast("long"), _ANCHOR_BITS) + _anchor_id(
        "text_id"
    )
    postings_df = sets_df.withColumn("badge", F.when(~F.col("weak"), cell_id)).select(
        "text_id", "badge", F.explode("signatures").alias("signature")
    )
    signature_cells_df = scratch.store(
        postings_df.groupBy("signature")
        .agg(F.max("badge").alias("cell"), F.count("*").alias("sets"))
        .filter("sets > 1 AND cell IS NOT NULL")
        .drop("sets")
    )
    memberships_df = lookup(postings_df.drop("badge"), signature_cells_df, "signature")
    return memberships_df.groupBy("text_id").agg(F.collect_set("cell").alias("cells"))


def explode_memberships(members_df: DataFrame) -> DataFrame:
    """Return one row per member and ``cell``, with the ``load`` the member adds to a block."""
    load = F.greatest("n_shingles", F.lit(_MIN_MEMBER_LOAD))
    return members_df.select("*", load.alias("load"), F.explode("cells").alias("cell"))


def assign_cliques(
    memberships_df: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Assign a ``clique`` to members within half the maximum match distance of their cell's anchor.

    Jaccard distance satisfies the triangle inequality, so all members of a clique match each other.
    """
    anchor = F.min_by(F.struct("shared", "n_shingles"), "text_id").alias("anchor")
    is_anchor = _anchor_id("text_id") == _anchor_id("cell")
    anchors_df = scratch.store(
        memberships_df.filter(is_anchor).groupBy("cell").agg(anchor)
    )
    overlap = F.arrow_udf(_intersection_sizes, "long")("shared", "anchor.shared")
    union = F.col("n_shingles") + F.col("anchor.n_shingles") - overlap
    clique_threshold = (1 + threshold) / 2
    return (
        lookup(memberships_df, anchors_df, "cell")
        .filter(
            clique_threshold.denominator * overlap >= clique_threshold.numerator * union
        )
        .groupBy("text_id", "copies")
        .agg(F.max("cell").alias("clique"))
    )


def mark_largest_class_settled(
    memberships_df: DataFrame, label_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Mark each cell's largest class as ``settled``. Unlabeled weak sets count as one class."""
    class_label = F.coalesce(label_col, F.when(F.col("weak"), _WEAK_LABEL))
    sizes_df = (
        memberships_df.groupBy("cell", class_label.alias("kind")).count().dropna()
    )
    largest_df = scratch.store(
        sizes_df.groupBy("cell").agg(F.max_by("kind", "count").alias("main"))
    )
    is_largest = F.coalesce(class_label == F.col("main"), F.lit(False))
    return lookup(memberships_df, largest_df, "cell", "left").withColumn(
        "settled", is_largest
    )


def verify_cells(
    memberships_df: DataFrame,
    threshold: Fraction,
    block_tokens: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare the members of each cell pairwise, skipping pairs where both are ``settled``.

    Returns, per tile, each matched ``text_id`` with the ``root`` of its connected component in that
    tile and its match count (``links``), weighted by the other texts' ``copies``. A pair is counted
    only in the lowest cell that contains both, and not at all if both are in the same ``clique``.
    """
    settled, load = F.col("settled"), F.col("load")
    loads = [
        F.sum(F.when(condition, load).otherwise(0)) for condition in (~settled, settled)
    ]
    n_open, n_settled = (F.ceil(total / block_tokens) for total in loads)
    block_counts_df = memberships_df.groupBy("cell").agg(
        n_open.alias("n_open"), n_settled.alias("n_settled")
    )
    # Nearly all cells are a single unsettled block, so the lookup table holds only the exceptions.
    overrides_df = scratch.store(block_counts_df.filter("n_open != 1 OR n_settled > 0"))
    n_open = F.coalesce("n_open", F.lit(1))
    n_settled = F.coalesce("n_settled", F.lit(0))

    row_hash = F.xxhash64("text_id", "cell")
    block = F.when(settled, n_open + F.pmod(row_hash, n_settled)).otherwise(
        F.pmod(row_hash, n_open)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_open + F.when(settled, 0).otherwise(n_settled) - 1
    )
    tiles_df = (
        lookup(memberships_df, overrides_df, "cell", "left")
        .filter(n_open > 0)
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("cell", "low", "high", "block", *_MEMBER_FIELDS)
    )
    verified_df = tiles_df.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _verify_tile(tile, threshold), _MATCH_SCHEMA
    )
    return scratch.store(verified_df)


def _anchor_id(column: str) -> Column:
    return F.pmod(column, F.lit(1 << _ANCHOR_BITS))


def _intersection_sizes(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    sets = (
        (np.frombuffer(raw, np.uint64) for raw in side.to_pylist())
        for side in (ours, theirs)
    )
    counts = [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(*sets)]
    return pa.array(counts, pa.int64())


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    names = ("text_id", "copies", "n_shingles", "block", "low", "high", "cell")
    ids, copies, sizes, block, low, high, cell = (
        tile[name].to_numpy() for name in names
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    bounds = bounds_of(pc.binary_length(tile["shared"]).to_numpy() // 8)
    shingles = RaggedArray(unpack_array(tile["shared"], np.uint64), bounds)
    overlap = _count_pairwise_overlaps(
        shingles.values, shingles.owners(), len(ids), left, right
    )
    union = sizes[left, None] + sizes[right] - overlap
    is_similar = threshold.denominator * overlap >= threshold.numerator * union
    is_similar &= left[:, None] != right

    cells = pc.list_flatten(tile["cells"]).to_numpy()
    is_lower = cells < cell[0]
    row_indices = pc.list_parent_indices(tile["cells"]).to_numpy()
    count_mask = is_similar & (
        _count_pairwise_overlaps(
            cells[is_lower], row_indices[is_lower], len(ids), left, right
        )
        == 0
    )
    clique = tile["clique"].fill_null(0).to_numpy()
    count_mask &= (clique[left, None] != clique[right]) | (clique[right] == 0)
    match_counts = np.zeros(len(ids), np.int64)
    match_counts[left], match_counts[right] = (
        count_mask @ copies[right],
        copies[left] @ count_mask,
    )

    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(left, right)] = is_similar
    roots = _find_component_roots(adjacency | adjacency.T)
    matched = roots >= 0
    return pa.table(
        {
            "text_id": ids[matched],
            "root": ids[roots[matched]],
            "links": match_counts[matched],
        }
    )


def _count_pairwise_overlaps(
    values: np.ndarray,
    row_indices: np.ndarray,
    n_sets: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each ``left``/``right`` pair. Not valid for self-pairs."""
    order = np.argsort(values)
    _, counts = np.unique(values[order], return_counts=True)
    row_indices = row_indices[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    col_indices = np.repeat(np.arange(len(counts)), counts)
    bounds = bounds_of(counts)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(counts), _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, len(counts))
        entries = slice(bounds[start], bounds[end])
        incidence = np.zeros((n_sets, end - start), np.float32)
        incidence[row_indices[entries], col_indices[entries] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, or -1 if it is isolated."""
    roots = np.full(len(adjacency), -1)
    for node in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
