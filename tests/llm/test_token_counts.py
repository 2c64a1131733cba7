"""Test trie-based token counts against the Unigram model from the tokenizers library."""

from __future__ import annotations

import re

import pytest
from tokenizers.models import Unigram

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm.token_counts import ForwardTrie, count_tokens, load_pieces


@pytest.mark.parametrize("max_trie_nodes", [600_000, 50])
def test_counts_match_reference_tokenizer(spark, max_trie_nodes):
    pieces = load_pieces()
    byte_fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_fallback, *pieces.items()], 0, True)
    rows = [(n, generate_text(n, n)) for n in range(40)] + make_edge_case_rows()
    rows += [
        (50, "  Indented\n\n    code(x) = 12\tgrößer ▁ 字𓀀 "),
        (51, "\n"),
        (52, " "),
    ]

    expected = []
    for doc_id, text, *_ in rows:
        normalized = " " + text.replace("▁", " ") if text else ""
        pretokens = re.findall(r"\n| +[^ \n]*|[^ \n]+", normalized)
        expected.append(
            (doc_id, len(pretokens), sum(len(model.tokenize(p)) for p in pretokens))
        )
    counts_df = count_tokens(
        documents(spark, rows, clashing=True), pieces, max_trie_nodes
    )
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_pretokens", "n_tokens"
    ) == sort_rows(expected)
    assert_extra_columns_preserved(counts_df)


def test_trie_reuses_prefixes_and_breaks_ties_by_fewest_tokens():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "ab": -2.0, "abb": -9.0}, max_nodes=100)
    results = [trie.insert(pretoken) for pretoken in ("abab", "abb", "ab", "abab")]
    assert results == [(2, -4.0), (2, -3.0), (1, -2.0), (2, -4.0)]
    assert len(trie) == 5


def test_output_column_overwrites_input_column_with_same_name(spark):
    docs_df = documents(spark, [(1, "aa", "old")]).withColumnRenamed("lang", "N_Tokens")
    counts_df = count_tokens(docs_df, {" ": -1.0, "a": -2.0})
    assert collect_sorted_rows(counts_df) == [(1, "aa", None, 1, 3, -5.0)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), {"a": -1.0}).collect() == []
