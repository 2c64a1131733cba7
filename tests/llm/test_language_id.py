"""Test the byte-level language classifier's gradients and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_data_dir
from tillhouse.llm.language_id import (
    ByteNetwork,
    identify_languages,
    train_language_network,
)
from tillhouse.llm.queries import predicted_languages, read_corpus

# Simulate a second language by mapping Latin letters to Greek.
LATIN_TO_GREEK = str.maketrans("aeioulmnrst", "αειουλμνρστ")


def test_identifies_language_of_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    predictions_df = predicted_languages(spark, data_dir).join(
        read_corpus(spark, data_dir), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out) > 100
    )
    assert all(0 <= row.score <= 1 for row in held_out)


def test_handles_edge_case_rows_and_uses_full_text_of_long_documents(spark):
    training_rows = [
        (n, generate_text(n, 50), "en") for n in range(20)
    ] + make_edge_case_rows()[:5]
    training_rows += [
        (n, generate_text(n, 50).translate(LATIN_TO_GREEK), "el") for n in range(20, 25)
    ]
    network = train_language_network(documents(spark, training_rows), steps=100)
    assert network.languages == ("el", "en")

    mostly_greek_text = generate_text(30, 2000) + generate_text(31, 3000).translate(
        LATIN_TO_GREEK
    )
    rows = [(1, mostly_greek_text), (2, "12 + 34 = ?"), *make_edge_case_rows()]
    predictions_df = identify_languages(documents(spark, rows, clashing=True), network)
    actual = {
        row.doc_id: (row.lang_pred, row.score > 0) for row in predictions_df.collect()
    }
    assert actual[1] == ("el", True) and actual[9005] == actual[9008] == ("en", True)
    assert actual[2] == actual[9001] == actual[9002] == actual[9003] == ("und", False)
    assert_extra_columns_preserved(predictions_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(257, 8), (32, 6), 6, (6, 3), 3]
    network = ByteNetwork(
        ("a", "b", "c"), *(rng.normal(0, 0.3, shape) for shape in shapes)
    )
    windows = rng.integers(0, 5, (20, 7))
    labels = rng.integers(0, 3, 7)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(7), labels]).mean()

    for weight, gradient in zip(network.weights(), network.gradients(windows, labels)):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, weight.shape)
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_empty_tables(spark):
    network = train_language_network(documents(spark, []))
    assert identify_languages(documents(spark, []), network).collect() == []
    predictions_df = identify_languages(documents(spark, [(1, "text")]), network)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
