"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST, sort_rows, collect_sorted_rows, settings
from tillhouse.llm import packed
from tillhouse.llm.candidate_cells import verify_cells
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tillhouse.llm.prefix_signatures import prefix_signatures


def brute_force_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    width, shingle_sets = similarity.width, []
    for row in rows:
        words = split_words(row[1], lower=True)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and left
            if len(left & right) >= similarity.threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    results = []
    for i, row in enumerate(rows):
        component = [i]
        for node in component:
            component += set(neighbors[node]) - set(component)
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        results.append(
            (row[0], len(shingle_sets[i]), min(ids, default=None), len(neighbors[i]))
        )
    return sort_rows(results)


def generate_near_duplicates() -> list[tuple]:
    """Generate texts derived from one another by small edits, many near a similarity threshold."""
    rng, texts = random.Random(1), []
    for seed, size in enumerate([2, 3, 5, 9, 17, 34, 66, 70, 130]):
        variants = [split_words(generate_text(seed, size))]
        for _ in range(24):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [["the"], ["OF", "a"], ["of"]]
            )
            variants.append(words[: rng.choice([None, None, -1])] or words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, Fraction(85, 100)),
        SimilarityConfig(2, Fraction(7, 10), class_levels=(3, 4), block_tokens=3000),
    ],
    ids=["production", "combinations and small blocks"],
)
def test_components_and_neighbor_counts_match_brute_force(spark, similarity):
    rows = generate_near_duplicates() + make_edge_case_rows()
    with settings(spark, NO_BROADCAST if similarity.width == 2 else {}):
        joined_df = jaccard_join(documents(spark, rows, clashing=True), similarity)
    assert collect_sorted_rows(joined_df) == brute_force_jaccard_join(rows, similarity)


def test_matches_brute_force_with_multi_hop_shingle_counting(spark, monkeypatch):
    monkeypatch.setattr(packed, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(packed, "MAX_FAN", 3)
    rows = generate_near_duplicates()
    assert packed.ShuffleRoute.for_text(
        sum(len(text) for _, text in rows)
    ) == packed.ShuffleRoute(3, 2)
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows))
    ) == brute_force_jaccard_join(rows, SimilarityConfig())


def test_keeps_one_row_per_connected_component(spark):
    rows = generate_near_duplicates() + make_edge_case_rows()
    similarity = SimilarityConfig(3, block_tokens=1600)
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, clashing=True), similarity
    )
    expected = brute_force_jaccard_join(list(dict.fromkeys(rows)), similarity)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id, _, min_id, _ in expected if doc_id == min_id
    ]
    assert_extra_columns_preserved(deduplicated_df)


@pytest.fixture
def reported():
    """Record the number of rows returned by each call to ``verify_cells``."""
    counts = []

    def verify_and_count(*args):
        verified_df = verify_cells(*args)
        counts.append(verified_df.count())
        return verified_df

    with mock.patch("tillhouse.llm.jaccard_join.verify_cells", verify_and_count):
        yield counts


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates])
def test_avoids_all_pairs_comparison_in_large_near_duplicate_cluster(
    spark, reported, operator
):
    rows = [(n, f"{generate_text(0, 100)} visitor{n}") for n in range(600)] * 2
    # Each block holds ten texts, so an all-pairs comparison would report each text 60 times.
    result_df = operator(documents(spark, rows), SimilarityConfig(block_tokens=5120))
    assert sum(reported) < 4 * 600
    if operator is jaccard_join:
        assert collect_sorted_rows(result_df) == sort_rows(
            (n, 97, 0, 1199) for n, _ in rows
        )
    else:
        assert collect_sorted_rows(result_df, "doc_id") == [(0,)]


def test_templated_pages_match_only_the_base_template(spark):
    rows = [
        (n, f"{generate_text(0, 104)} {generate_text(n, 20)}") for n in range(1, 300)
    ] + [(300, generate_text(0, 104))]
    joined_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(block_tokens=5120)
    )
    assert collect_sorted_rows(joined_df) == [
        *[(n, 120, 1, 1) for n in range(1, 300)],
        (300, 100, 1, 299),
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = split_words(generate_text(0, 23))
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
    ]
    joined_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(4, Fraction(85, 100))
    )
    assert collect_sorted_rows(joined_df) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_similar_sets_always_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    for _ in range(1500):
        union_size = int(rng.integers(1, 300))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        levels = rng.choice([2, 7, 12], union_size, p=rng.dirichlet([0.4] * 3))
        # Worst case: the tokens in the symmetric difference sort first.
        order = (
            np.lexsort((tokens, levels))
            if rng.random() < 0.7
            else rng.permutation(union_size)
        )
        diff_size = union_size - math.ceil(threshold * union_size)
        is_left = rng.random(diff_size) < rng.choice([0, 0.5])
        signatures = []
        for exclusive_indices in (
            order[:diff_size][is_left],
            order[:diff_size][~is_left],
        ):
            indices = np.concatenate([exclusive_indices, order[diff_size:]])
            signatures.append(
                set(
                    prefix_signatures(
                        tokens[indices], levels[indices], len(indices), threshold
                    )
                )
            )
        assert signatures[0] & signatures[1]


def test_sets_sharing_one_frequent_token_share_no_signature():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 199, np.uint64))
    token_sets = tokens[:100], np.append(tokens[0], tokens[100:])

    def get_shared_signatures(level: int) -> set:
        signatures = [
            prefix_signatures(token_set, np.full(100, level), 100, Fraction(4, 5))
            for token_set in token_sets
        ]
        return set(signatures[0]) & set(signatures[1])

    assert (
        get_shared_signatures(level=2)
        and not get_shared_signatures(level=8)
        and not get_shared_signatures(level=20)
    )
