"""A keyed permutation over an integer domain of arbitrary size (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A balanced Feistel network keyed by ``key``. Set ``backwards`` to apply the inverse."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, domain_size)``. ``tweak`` selects the permutation.

        The domain is rounded up to a perfect square; cycle walking brings the result back in range.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{domain_size}/".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(f"{round_index}/{half}".encode())
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(value, modulus)
            if self.backwards:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols`` as a mixed-radix number, so each stays within its own alphabet."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.permute(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
