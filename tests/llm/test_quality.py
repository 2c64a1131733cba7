"""Test text quality signals against a Python reference, and host filtering on synthetic hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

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
from tillhouse.llm.quality import (
    estimate_beta_prior,
    drop_low_quality,
    evaluate_quality,
)

SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_signals(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "é<b> ", "\n", " \r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(300)
    ] + make_edge_case_rows()
    result_df = evaluate_quality(documents(spark, rows, clashing=True))
    assert collect_sorted_rows(result_df, *SIGNAL_COLUMNS) == sort_rows(
        compute_expected_signals(*row[:2]) for row in rows
    )


def test_each_rule_flags_only_violating_documents(spark):
    clean_text = generate_text(0, 60)
    repeated_phrase = generate_text(1, 9)
    # The low-quality and abusive samples are synthetic.
    failed_rules_by_text = {
        generate_text(0, 20): [],
        f"{repeated_phrase} {generate_text(2, 42)} {repeated_phrase}": [],
        f"{clean_text} Take out the trash.": [],
        generate_text(0, 19): ["too_short"],
        f"{repeated_phrase} {generate_text(2, 41)} {repeated_phrase}": ["repetitive"],
        clean_text.replace(" ", " | "): ["symbols"],
        clean_text.replace("\n", "\nMenu\n"): ["duplicate_lines"],
        " ".join(word * 8 for word in split_words(clean_text)): ["word_length"],
        clean_text.upper(): ["shouting"],
        f"Stupid {clean_text} idiot!": ["abusive"],
    }
    result_df = evaluate_quality(documents(spark, enumerate(failed_rules_by_text)))
    expected = [
        (n, failed, not failed)
        for n, failed in enumerate(failed_rules_by_text.values())
    ]
    assert collect_sorted_rows(result_df, "doc_id", "failed_rules", "kept") == expected


def test_drops_entire_low_quality_host_unless_sample_is_small(spark):
    host_counts = {f"site{n}": (30, 2 + n % 3) for n in range(12)}
    host_counts |= {"farm": (30, 24), "tiny": (3, 2), None: (30, 29)}
    rows = [
        (n, "junk" if n < failures else generate_text(n, 25), "en", host)
        for host, (count, failures) in host_counts.items()
        for n in range(count)
    ]
    with settings(spark, NO_BROADCAST):
        filtered_df = drop_low_quality(documents(spark, rows, clashing=True))
        expected = [row for row in rows if row[1] != "junk" and row[3] != "farm"]
        assert collect_sorted_rows(
            filtered_df, "doc_id", "text", "lang", "source"
        ) == sort_rows(expected)
        assert_extra_columns_preserved(filtered_df)


def test_estimates_beta_prior_from_hosts_of_unequal_size(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 80) for _ in range(5000)]
    rates = [rng.betavariate(3, 12) for _ in sizes]
    failures = [
        sum(rng.random() < rate for _ in range(size))
        for size, rate in zip(sizes, rates)
    ]
    host_counts_df = spark.createDataFrame(
        pa.table({"documents": sizes, "failures": failures})
    )
    assert estimate_beta_prior(host_counts_df) == pytest.approx((0.2, 15), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
