"""Deduplication of repeated runs of lines, using only DataFrame operations.

Each text is converted to a sequence of line hashes. A unique line can't be part of a repeat, so
only the segments between unique lines are kept, and identical segments are reduced to their first
occurrence. In the segments' suffix array, all occurrences of a run are adjacent and form an interval
whose longest common prefix (LCP) is at least the run's length. The earliest occurrence in each
interval is kept. The rest are duplicates, which merge into maximal runs where they overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import WHITE_SPACE, bind_once
from tillhouse.llm.frames import KEY, document_key, join_results, workspace
from tillhouse.llm.suffix_array import build_suffix_array
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import POSITION_COL, with_window_columns
from tillhouse.sources.scratch import ScratchSpace, materialize

# Match a newline only before a non-blank line, so blank lines stay with the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 50
) -> DataFrame:
    """Delete from ``text`` every run of lines that also starts earlier in the corpus.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so short lines that
    repeat by chance are kept. Lines are compared by a 64-bit hash after trimming whitespace. Blank
    lines aren't counted, and are kept or deleted with the preceding line. Occurrences are ordered
    by ``doc_id``, then line number. Adds ``deleted_lines`` (zero-based) and ``longest_repeat``, the
    length in lines of the longest repeat starting at a deleted line.

    Null or empty text is unchanged, fully duplicated text becomes empty, and long texts are not
    truncated. Null IDs sort last, and different texts with the same ID are ordered by hash. Rows
    with the same ID and text are treated as one document and all get its result. Empty input
    returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    with workspace(docs.sparkSession) as scratch:
        segments = scratch.store(
            _find_repeated_segments(docs, min_lines, min_chars, scratch)
        )
        first_segments = scratch.store(
            segments.groupBy("digest").agg(
                F.min(F.struct("sequence", "lines")).alias("first")
            )
        )
        origins = first_segments.select(
            "digest", F.col("first.sequence").alias("origin")
        )
        duplicate_segments = lookup(segments, origins, "digest").filter(
            F.col("sequence") > F.col("origin")
        )
        length = F.size("lines")
        full_segment_runs = duplicate_segments.select(
            "sequence",
            F.lit(0).alias("offset"),
            length.alias("depth"),
            length.alias("repeat"),
        )
        suffixes = build_suffix_array(
            first_segments.select("first.sequence", F.inline("first.lines")), scratch
        )
        deletions = materialize(
            _aggregate_deleted_lines(
                full_segment_runs.unionByName(
                    _find_duplicate_runs(suffixes, min_lines, scratch)
                )
            )
        )

    defaults = {
        "deleted_lines": F.array().cast("array<int>"),
        "longest_repeat": F.lit(0),
    }
    annotated_docs = join_results(docs, document_key("text"), deletions, **defaults)
    return annotated_docs.withColumn(
        "text", _remove_lines(F.col("text"), F.col("deleted_lines"))
    )


def _find_repeated_segments(
    docs: DataFrame, min_lines: int, min_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each segment of consecutive non-unique lines that is long enough to contain a run.

    ``sequence`` identifies where the segment starts and sorts in corpus order. Each element of
    ``lines`` is an input item for ``build_suffix_array``, with ``shortest`` giving the minimum
    length of a qualifying run that starts at that line.
    """
    document = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", document_key("text").alias(KEY)
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    lines = scratch.store(
        docs.select(document.alias("document"), "text")
        .select(
            "document",
            F.posexplode(F.split("text", _LINE_BREAK)).alias("number", "line"),
        )
        .select(
            "document",
            "number",
            F.xxhash64(trimmed).alias("symbol"),
            F.length(trimmed).alias("chars"),
        )
    ).filter("chars > 0")
    repeated_hashes = scratch.store(
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    segments = (
        lookup(lines, repeated_hashes, "symbol")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "symbol", "chars"))).alias(
                "lines"
            )
        )
        .select("document", F.posexplode("lines").alias("index", "line"))
        .groupBy("document", F.col("line.number") - F.col("index"))
        .agg(F.sort_array(F.collect_list("line")).alias("run"))
    )
    run = F.col("run")

    def build_suffix_item(line: Column, offset: Column) -> Column:
        chars, qualifying_lengths = F.lit(0), []
        for depth in range(1, min_lines):
            chars = chars + F.get(run, offset + depth - 1)["chars"]
            qualifying_lengths.append(F.when(chars >= min_chars, depth))
        return F.struct(
            offset.alias("offset"),
            line["symbol"].alias("symbol"),
            F.get(run, offset - 1)["symbol"].alias("before"),
            (F.size(run) - offset).alias("remaining"),
            F.coalesce(*qualifying_lengths, F.lit(min_lines)).alias("shortest"),
        )

    total_chars = F.aggregate(run["chars"], F.lit(0), lambda acc, chars: acc + chars)
    return segments.filter(
        (F.size(run) >= min_lines) | (total_chars >= min_chars)
    ).select(
        F.struct("document.*", run[0]["number"].alias("start")).alias("sequence"),
        F.xxhash64(run["symbol"]).alias("digest"),
        F.transform(run, build_suffix_item).alias("lines"),
    )


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the suffixes whose first ``depth`` lines duplicate an earlier run.

    LCP intervals are only needed up to depth ``min_lines``: deeper ones are nested within these,
    and a longer run is covered by its sub-runs of ``min_lines`` lines. ``repeat`` is the full
    length of the repeat.
    """
    lcp, depth = F.col("lcp"), F.col("depth")
    interval_starts = {
        f"opened_{n}": F.when(lcp < n, F.col(POSITION_COL))
        for n in range(1, min_lines + 1)
    }
    windowed = with_window_columns(
        suffixes, "symbol", previous=interval_starts, following={"lcp_below": lcp}
    )
    intervals = [
        F.struct(
            F.lit(n).alias("depth"),
            (F.coalesce(start, name) * min_lines + n).alias("interval"),
        )
        for n, (name, start) in enumerate(interval_starts.items(), 1)
    ]
    occurrences = scratch.store(
        windowed.withColumn("repeat", F.greatest(lcp, "lcp_below"))
        .select(
            "sequence", "offset", "shortest", "repeat", F.inline(F.array(*intervals))
        )
        .filter(depth.between(F.col("shortest"), F.col("repeat")))
    )
    corpus_position = F.struct("sequence", "offset")
    first_occurrences = occurrences.groupBy("interval").agg(
        F.min(corpus_position).alias("first")
    )
    duplicates = lookup(occurrences, first_occurrences, "interval").filter(
        corpus_position > F.col("first")
    )
    return duplicates.select("sequence", "offset", "depth", "repeat")


def _aggregate_deleted_lines(duplicate_runs: DataFrame) -> DataFrame:
    start = F.col("sequence.start") + F.col("offset")
    line_numbers = F.sequence(start, start + F.col("depth") - 1)
    deleted_lines = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list(line_numbers)))
    )
    return duplicate_runs.groupBy(F.col("sequence")[KEY].alias(KEY)).agg(
        deleted_lines.alias("deleted_lines"), F.max("repeat").alias("longest_repeat")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda index: lines[index])
        )

    return F.when(
        F.size(line_numbers) > 0,
        bind_once(F.split(text, _LINE_BREAK), join_remaining_lines),
    ).otherwise(text)
