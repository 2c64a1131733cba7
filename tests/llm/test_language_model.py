"""Test the Bloom filter n-gram model against a reference implementation with exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import packed
from tillhouse.llm.language_model import score_documents, train_ngram_model

END_TOKEN = " "


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(60):
        state = (state * 7 + rng.choice([1, 2])) % 101
        words.append(f"W{state}")
    return " ".join(words)


def brute_force_scores(
    training_rows: list[tuple], rows: list[tuple], order: int
) -> list[tuple]:
    def extract_ngrams(text):
        tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
            for end in ends
        ]

    def get_quantized_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    counts = Counter(
        ngram
        for row in training_rows
        for ngrams in extract_ngrams(row[1])
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    results = []
    for doc_id, text, *_ in rows:
        token_ngrams, base_score, score = extract_ngrams(text), 0.0, 0.0
        for unigram, *higher_order_ngrams in token_ngrams:
            base_score += math.log10((counts[unigram] + 0.5) / smoothed_total)
            prob = (get_quantized_count(unigram) + 0.5) / smoothed_total
            for ngram in higher_order_ngrams:
                if context_count := get_quantized_count(ngram[:-1]):
                    weight = 0.5 * context_count / (context_count + 20)
                    prob = (
                        weight * get_quantized_count(ngram) / context_count
                        + (1 - weight) * prob
                    )
            score += math.log10(prob)
        in_vocab_count = sum(counts[ngrams[0]] > 0 for ngrams in token_ngrams)
        results.append((doc_id, len(token_ngrams), in_vocab_count, base_score, score))
    return sort_rows(results)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_reference_with_and_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr(packed, "SHARD_BYTES", 50_000)
    training_rows = [
        (n, generate_markov_text(n)) for n in range(100)
    ] + make_edge_case_rows()
    rows = [*training_rows, (100, generate_markov_text(100)), (101, "never seen w1")]
    model = train_ngram_model(documents(spark, training_rows), order)
    assert model.n_parts > 3

    docs = documents(spark, rows, clashing=True)
    scored_rows = collect_sorted_rows(score_documents(docs, model))
    for actual, expected in zip(
        scored_rows, brute_force_scores(training_rows, rows, order), strict=True
    ):
        assert actual[:4] == pytest.approx(expected[:4])
        assert actual[4] == pytest.approx(expected[4], rel=0.03, abs=0.7)
    assert (
        collect_sorted_rows(score_documents(docs, model, max_broadcast_bytes=0))
        == scored_rows
    )


def test_multi_hop_shuffle_and_partition_replication_preserve_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(packed, "SHARD_BYTES", 1500)
    training_rows = [(n, generate_markov_text(n)) for n in range(48)]
    docs = documents(
        spark,
        [(n, generate_markov_text(n)) for n in range(100)]
        + [(100, None), (101, "new w1")],
    )
    single_hop_model = train_ngram_model(documents(spark, training_rows))
    monkeypatch.setattr(packed, "MAX_FAN", 2)
    multi_hop_model = train_ngram_model(documents(spark, training_rows).repartition(5))
    assert (single_hop_model.route, multi_hop_model.route) == (
        packed.ShuffleRoute(8, 1),
        packed.ShuffleRoute(2, 3),
    )

    assert collect_sorted_rows(multi_hop_model.parts) == collect_sorted_rows(
        single_hop_model.parts
    )
    scored_df = score_documents(docs, multi_hop_model, max_broadcast_bytes=0)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        score_documents(docs, single_hop_model)
    )


def test_held_out_text_scores_much_higher_than_shuffled_text(spark):
    model = train_ngram_model(
        documents(spark, [(n, generate_markov_text(n)) for n in range(100)])
    )
    shuffled_text = " ".join(
        random.Random(0).sample(split_words(generate_markov_text(100)), 60)
    )
    docs = documents(spark, [(1, generate_markov_text(100)), (2, shuffled_text)])
    original_row, shuffled_row = (
        score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > original_row.base_score + 50 > shuffled_row.score + 50


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1000])
def test_empty_tables(spark, max_broadcast_bytes):
    model = train_ngram_model(documents(spark, []))
    assert (
        score_documents(documents(spark, []), model, max_broadcast_bytes).collect()
        == []
    )
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), model, max_broadcast_bytes
    )
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0.0, 0.0)]
