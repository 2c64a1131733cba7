"""Blocked Bloom filters: a key's bits all lie in one 64-bit word, so a probe reads memory once."""

from __future__ import annotations

import numpy as np

_BITS_PER_KEY = 5


def get_word_indices(keys: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
    """Map each well-mixed, unsigned 64-bit key to a word index in a filter of ``n_words`` words."""
    return ((keys >> 32) * n_words >> 32).view(np.int64)


def get_bit_masks(keys: np.ndarray) -> np.ndarray:
    """Return the bit mask that each key sets in its word."""
    masks = np.zeros_like(keys)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        masks |= np.uint64(1) << (keys >> shift & 63)
    return masks


def add(bloom_filter: np.ndarray, keys: np.ndarray) -> None:
    """Insert ``keys`` into ``bloom_filter`` in place."""
    np.bitwise_or.at(
        bloom_filter, get_word_indices(keys, len(bloom_filter)), get_bit_masks(keys)
    )


def members(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that may be in the filter, given the filter word for each key."""
    # Checking only the first bit already rules out most non-members.
    candidates = np.flatnonzero(words >> (keys & 63) & 1)
    masks = get_bit_masks(keys[candidates])
    return candidates[words[candidates] & masks == masks]
