"""Generalized suffix array construction by prefix doubling, using only DataFrame operations.

Suffixes that share their first ``depth`` symbols form a bucket. Sorting each bucket by the bucket
of the suffix ``depth`` symbols ahead doubles the depth (Manber and Myers, 1993). A bucket is keyed
by its first symbol and its rank among suffixes starting with that symbol, so a round needs no
global sort and fully sorted sequences can be skipped (Larsson and Sadakane, 2007).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ordered import with_window_columns, partition_by_range
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import ScratchSpace

_ROUNDS_PER_PASS = 4

# A bucket is skewed if its suffix count exceeds both this value and twice the mean partition size.
SKEW_THRESHOLD = 1000


def build_suffix_array(
    items: DataFrame, scratch: ScratchSpace, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Sort the suffixes of all sequences and compute longest common prefix (LCP) lengths.

    ``items`` has one row per ``sequence`` and zero-based ``offset``, with the ``symbol`` at that
    offset, the previous symbol or null (``before``), and the suffix length (``remaining``). Rows are
    returned in suffix order, as produced by ``partition_by_range``, with ties broken by sequence.
    ``lcp`` is the length of the prefix each suffix shares with the previous one in that order.

    Each sequence must fit in a single task, but a bucket may span several.
    """
    bucketed = _sort_into_buckets(items, scratch, skew_threshold)
    partitioned = partition_by_range(
        bucketed, ["symbol", "bucket.rank", "sequence"], scratch
    )
    suffix_struct = F.struct("sequence", "offset", "bucket", "before", "remaining")
    suffix_pairs = scratch.store(
        with_window_columns(partitioned, "symbol", previous={"above": suffix_struct})
    )
    return scratch.store(_with_lcp(suffix_pairs).drop("bucket", "parted_at", "above"))


def _sort_into_buckets(
    items: DataFrame, scratch: ScratchSpace, skew_threshold: int
) -> DataFrame:
    """Run prefix doubling until only identical suffixes share a ``bucket``."""
    suffixes = items.withColumns(
        {"bucket": _bucket_key(F.lit(0)), "parted_at": F.lit(0)}
    )
    depth, finished = 1, []
    while True:
        suffixes = scratch.store(suffixes)
        bucket_stats = (
            suffixes.filter(F.col("remaining") >= depth)
            .groupBy("bucket")
            .agg(F.count("*").alias("size"), F.max("remaining").alias("longest"))
        )
        max_bucket_size, n_suffixes, max_tied_length = bucket_stats.agg(
            F.max("size"),
            F.sum("size"),
            F.max(F.when(F.col("size") > 1, F.col("longest"))),
        ).first()
        if (max_tied_length or 0) <= depth:
            break
        is_finished = F.col("offset") + F.col("remaining") < depth
        finished.append(suffixes.filter(is_finished))
        suffixes = suffixes.filter(~is_finished)
        is_skewed = max_bucket_size > max(
            skew_threshold, 2 * n_suffixes / get_shuffle_partitions(items.sparkSession)
        )
        # Buckets never grow, so once there is no skew, several rounds can run without rechecking.
        for _ in range(1 if is_skewed else _ROUNDS_PER_PASS):
            if depth < max_tied_length:
                suffixes = _run_doubling_round(
                    suffixes, depth, scratch if is_skewed else None
                )
                depth *= 2
        if max_tied_length <= depth:
            suffixes = scratch.store(suffixes)
            break
    return union_all([*finished, suffixes])


def _run_doubling_round(
    suffixes: DataFrame, depth: int, skew_scratch: ScratchSpace | None
) -> DataFrame:
    """Run one doubling round. ``parted_at`` is the last depth at which a suffix changed bucket."""
    suffix_pairs = suffixes.withColumn(
        "next", F.lead("bucket", depth).over(_sequence_window())
    )
    if skew_scratch:
        ranked = _count_smaller_in_ranges(
            skew_scratch.store(suffix_pairs), skew_scratch
        )
    else:
        # Suffixes shorter than depth equal all others in their bucket, so they need not be co-located.
        salt = F.when(F.col("remaining") < depth, F.col("sequence"))
        rank = F.rank().over(
            Window.partitionBy("symbol", "bucket.rank", salt).orderBy("next")
        )
        ranked = suffix_pairs.withColumn("smaller", rank - 1)
    n_smaller = F.col("smaller")
    updated_cols = {
        "bucket": _bucket_key(F.col("bucket.rank") + n_smaller),
        "parted_at": F.when(n_smaller > 0, depth).otherwise(F.col("parted_at")),
    }
    return ranked.withColumns(updated_cols).select(*suffixes.columns)


def _count_smaller_in_ranges(
    suffix_pairs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``smaller``, the number of suffixes in the same bucket with a lower ``next``.

    Uses range partitioning to spread skewed buckets across tasks.
    """
    counts = partition_by_range(
        suffix_pairs.groupBy("bucket", "next").count(), ["bucket", "next"], scratch
    )
    running_totals = with_window_columns(
        counts, "bucket", sums={"through": F.col("count")}
    )
    join_key = F.struct("bucket", "next").cast("string").alias("pair")
    smaller_counts = running_totals.select(
        join_key, (F.col("through") - F.col("count")).alias("smaller")
    )
    return lookup(suffix_pairs.select("*", join_key), smaller_counts, "pair")


def _with_lcp(suffix_pairs: DataFrame) -> DataFrame:
    """Add the ``lcp`` of each suffix and its predecessor in sort order (``above``).

    Symbols are compared only if the two suffixes have different preceding symbols. Otherwise the
    LCP is one less than at the previous offset (Kärkkäinen, Manzini and Puglisi, 2009).
    Two suffixes split into different buckets at depth d have an LCP in the range [d, 2d).
    """
    offset = F.col("offset")
    split_depth = F.col("parted_at")
    step = F.col("step")
    max_lcp = F.least(2 * split_depth - 1, "remaining", "above.remaining")
    is_equal = F.col("bucket") == F.col("above.bucket")
    is_reducible = F.coalesce(F.col("before") == F.col("above.before"), F.lit(False))

    def build_position(sequence_col: str, symbol_offset: Column) -> Column:
        return F.struct(
            F.col(sequence_col).alias("sequence"), symbol_offset.alias("offset")
        )

    probes = (
        suffix_pairs.filter(~is_equal & ~is_reducible & (split_depth < max_lcp))
        .withColumn("step", F.explode(F.sequence(split_depth, max_lcp - 1)))
        .select(
            "sequence",
            "offset",
            "step",
            F.explode(
                F.array(
                    build_position("sequence", offset + step),
                    build_position("above.sequence", F.col("above.offset") + step),
                )
            ).alias("at"),
        )
    )
    symbols = suffix_pairs.select(
        build_position("sequence", offset).alias("at"), "symbol"
    )
    mismatches = (
        probes.join(symbols, "at")
        .repartition("sequence", "offset")
        .groupBy("sequence", "offset", "step")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("sequence", "offset")
        .agg(F.min("step").alias("mismatch"))
    )
    known_lcp = (
        F.when(F.col("above").isNull(), 0)
        .when(is_equal, F.col("remaining"))
        .when(~is_reducible, F.coalesce("mismatch", max_lcp))
    )
    lcp = F.max(offset + known_lcp).over(_sequence_window()) - offset
    joined = suffix_pairs.join(mismatches, ["sequence", "offset"], "left")
    return joined.withColumn("lcp", lcp).drop("mismatch")


def _bucket_key(rank: Column) -> Column:
    return F.struct("symbol", rank.cast("long").alias("rank"))


def _sequence_window() -> Window:
    return Window.partitionBy("sequence").orderBy("offset")
