"""Test spaced-seed matching against brute-force alignment, using a synthetic benchmark."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST, sort_rows, collect_sorted_rows, settings
from tillhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
)


def benchmark(spark, items):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    rows = [dict(zip(schema.names, item)) for item in items]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    width, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return width >= 8 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + width], item_words[item_start:]
            )
        )
        <= max_mismatches
        for doc_start in range(len(doc_words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
    )


def test_flagged_items_match_brute_force(spark):
    rng = random.Random(0)
    items = [rng.choices("abcdefgh", k=size) for size in (5, 7, 8, 12, 13, 14, 20, 40)]
    texts = []
    for _ in range(400):
        substitution_rate, item = rng.choice([0, 0.1, 0.25]), rng.choice(items)
        passage = [
            "other" if rng.random() < substitution_rate else word for word in item
        ]
        passage = passage[rng.choice([0, 0, 1, 5]) :]
        texts.append(
            rng.choices("abc", k=rng.randrange(4)) + passage + ["z"] * rng.randrange(3)
        )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    with settings(spark, NO_BROADCAST):
        flagged_df = flag_contamination(
            docs, benchmark(spark, enumerate(map(" ".join, items)))
        )
        actual = {
            (row.doc_id, leak.item_id)
            for row in flagged_df.collect()
            for leak in row.leaks
        }
    assert 100 < len(actual) < 300
    assert actual == {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item)
    }


def test_matches_with_two_substitutions_but_not_three(spark):
    item = split_words(generate_text(0, 13))
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ["0" if n in positions else word for n, word in enumerate(item)]
        for positions in substitutions
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    flagged_df = flag_contamination(docs, benchmark(spark, [(1, " ".join(item))]))
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected


def test_detects_leak_at_end_of_long_text_and_preserves_edge_case_rows(spark):
    item = "Élan " + generate_text(1, 19)
    contaminated_row = (
        None,
        generate_text(2, 40_000) + "\n" + item.upper().replace(" ", ", "),
    )
    benchmark_df = benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "")]
    )
    docs = documents(
        spark,
        [*make_edge_case_rows(), contaminated_row, contaminated_row],
        clashing=True,
    )

    flagged_rows = (
        flag_contamination(docs, benchmark_df).filter("contaminated").collect()
    )
    expected_leaks = [(None, 40_000, 40_020), (7, 40_000, 40_020)]
    assert [list(map(tuple, row.leaks)) for row in flagged_rows] == [
        expected_leaks,
        expected_leaks,
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_sorted_rows(
        clean_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(make_edge_case_rows())
    assert_extra_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
    flagged_df = flag_contamination(
        documents(spark, [(1, generate_text(1, 20))]), benchmark(spark, [])
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "leaks", "contaminated") == [
        (1, [], False)
    ]


def test_rejects_masks_that_can_miss_a_leak():
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(masks=("111111",))
