"""Test the suffix array against a naive sort, and line deduplication against brute force."""

from __future__ import annotations

import random
from itertools import takewhile

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import NO_BROADCAST, sort_rows, collect_sorted_rows, settings
from tillhouse.llm.line_dedup import delete_repeated_runs
from tillhouse.llm.suffix_array import build_suffix_array
from tillhouse.operators.ordered import POSITION_COL
from tillhouse.sources.scratch import ScratchSpace


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    deleted.update(range(start, end))
                seen.add(run)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in deleted
        ]
        results.append((doc_id, "\n".join(remaining_lines), sorted(deleted)))
    return results


@pytest.mark.parametrize(
    "crowd", [10_000, 30], ids=["in windows", "crowded buckets split"]
)
def test_suffix_order_and_lcp_match_naive_sort(spark, crowd):
    rng = random.Random(0)
    sequences = [rng.choices([-5, 0, 7], k=rng.randint(1, 12)) for _ in range(12)]
    passage = rng.choices([-5, 0, 7], k=21)
    sequences += [[7] * 5] * 40 + [[7] * 23, passage + [0], [0, *passage, 7], passage]
    items = [
        {
            "sequence": seq_id,
            "offset": offset,
            "symbol": symbol,
            "remaining": len(symbols) - offset,
        }
        | {"before": symbols[offset - 1] if offset else None}
        for seq_id, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    expected, previous_suffix = [], []
    for suffix, *position in sorted(
        (
            sequences[item["sequence"]][item["offset"] :],
            item["sequence"],
            item["offset"],
        )
        for item in items
    ):
        common_prefix = takewhile(
            lambda pair: pair[0] == pair[1], zip(suffix, previous_suffix)
        )
        expected.append((*position, len(list(common_prefix))))
        previous_suffix = suffix

    with settings(spark, {"spark.sql.shuffle.partitions": "5"}), ScratchSpace(
        spark
    ) as scratch:
        suffixes_df = build_suffix_array(
            spark.createDataFrame(pa.Table.from_pylist(items)), scratch, crowd
        )
        actual = (
            suffixes_df.orderBy(POSITION_COL)
            .select("sequence", "offset", "lcp")
            .collect()
        )
    assert list(map(tuple, actual)) == expected


@pytest.mark.parametrize("min_lines, min_chars", [(3, 50), (5, 12)])
def test_deleted_lines_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    pool = ["a", "b", "c", "dd", "e" * 10, "f" * 30, "g" * 49, "h" * 50]
    rows = [
        (
            doc_id,
            [
                rng.choice([*pool, f"once {doc_id} {n}"])
                for n in range(rng.randint(1, 14))
            ],
        )
        for doc_id in range(-20, 50)
    ]
    rows += [
        (100 + n, lines[n % 3 :])
        for n, (_, lines) in enumerate(rows[:9])
        if lines[n % 3 :]
    ]
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in rows]
    rng.shuffle(rows)
    with settings(spark, NO_BROADCAST if min_lines == 5 else {}):
        deduplicated_df = delete_repeated_runs(
            documents(spark, rows), min_lines, min_chars
        )
        actual = collect_sorted_rows(deduplicated_df, "doc_id", "text", "deleted_lines")
    assert actual == brute_force_line_dedup(rows, min_lines, min_chars)


def test_removes_reformatted_duplicate_and_preserves_edge_case_rows(spark):
    passage = generate_text(1, 140).split("\n")
    original = "\n".join(passage)
    duplicate_rows = [
        (1, original),
        (2, "\nIntro\n\n  " + "\r\n\r\n".join(passage) + "\n\nEnd\n"),
        (None, original),
    ]
    deduplicated_df = delete_repeated_runs(
        documents(spark, make_edge_case_rows() + duplicate_rows, clashing=True)
    )
    unchanged_rows = [(*row[:2], 0) for row in make_edge_case_rows()]
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "longest_repeat"
    ) == sort_rows(
        [*unchanged_rows, (1, original, 0), (2, "\nIntro\n\nEnd\n", 14), (None, "", 14)]
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []
