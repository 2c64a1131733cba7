"""Prefix-filter signatures for set similarity joins: token combinations from an extended prefix.

With tokens sorted by ascending frequency, two similar sets share a token in their prefixes. However,
frequent tokens in a prefix also match many dissimilar sets. Tokens are therefore divided into
frequency classes, and class k produces signatures from combinations of k tokens (Wang et al., 2016).
The prefix is extended until any set that shares none of its signatures must be missing too many
tokens to be similar.

Combinations are formed within hash groups of each class, which keeps the number of signatures
proportional to the size of the set.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from tillhouse.llm.batches import GOLDEN_RATIO_64

# A token's level is the bit length of the number of sets containing it. Tokens are indexed
# individually below 32 sets, in pairs below 1,024, and in triples otherwise.
CLASS_LEVELS = (6, 11)


def prefix_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    set_size: int,
    threshold: Fraction,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
) -> np.ndarray:
    """Return the signatures of a set of ``set_size`` tokens.

    ``tokens`` and ``levels`` may omit tokens that are unique to this set. Any two sets with a
    Jaccard similarity of at least ``threshold`` are guaranteed to share a signature.
    """
    min_overlap = math.ceil(threshold * set_size)
    order = np.lexsort((tokens, levels))
    arities = np.searchsorted(class_levels, levels[order], "right") + 1
    sorted_tokens = list(zip(tokens[order].tolist(), arities.tolist()))
    signatures = []
    # Both sets in a pair must group tokens identically, so both use the scale of the smaller set.
    for scale in range(min_overlap.bit_length(), set_size.bit_length() + 1):
        n_groups = _choose_group_count(1 << scale - 1, threshold, len(class_levels) + 1)
        groups = defaultdict(list)
        mismatch_budget = len(sorted_tokens) - min_overlap
        for token, arity in sorted_tokens:
            if mismatch_budget < 0:
                break
            salted_token = token + scale * int(GOLDEN_RATIO_64)
            if arity == 1 or not n_groups:
                signatures.append(salted_token)
                mismatch_budget -= 1
                continue
            group = groups[arity, token % n_groups]
            signatures += [
                salted_token + sum(others) for others in combinations(group, arity - 1)
            ]
            group.append(token)
            mismatch_budget -= len(group) >= arity
    return np.array([signature % 2**64 for signature in signatures], np.uint64).view(
        np.int64
    )


def _choose_group_count(min_set_size: int, threshold: Fraction, n_classes: int) -> int:
    """Choose the number of groups per class for sets of at least ``min_set_size`` tokens.

    The first k - 1 tokens in a group of class k form no signature on their own. Their total across
    all groups must stay below the minimum overlap, or a prefix could run out of tokens. Returns 0
    for very small sets.
    """
    overhead_per_group = max(n_classes * (n_classes - 1) // 2, 1)
    max_groups = (math.ceil(threshold * min_set_size) - 1) // overhead_per_group
    return min(max_groups, math.ceil(2 * (1 - threshold) * min_set_size))
