"""A keyed permutation of any finite range: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Symbol = TypeVar("Symbol")

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Maps each value to its successor in a keyed ordering of its domain. Set ``step`` to -1 to invert the mapping.

    A plain cipher has about one fixed point per domain. Mapping to the successor avoids fixed points.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, tweak: str, value: int, domain_size: int) -> int:
        """Map ``value`` to another integer below ``domain_size``. Each tweak and size has its own permutation."""
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )
        modulus = math.isqrt(domain_size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 9

        def cycle_walk(block: int, encrypt: bool) -> int:
            while True:
                left, right = divmod(block, modulus)
                for round_index in (
                    range(ROUNDS) if encrypt else reversed(range(ROUNDS))
                ):
                    round_hash = keyed_hash.copy()
                    round_hash.update(
                        bytes([round_index])
                        + (right if encrypt else left).to_bytes(n_bytes)
                    )
                    mask = int.from_bytes(round_hash.digest(n_bytes))
                    left, right = (
                        (right, (left + mask) % modulus)
                        if encrypt
                        else ((right - mask) % modulus, left)
                    )
                if (block := left * modulus + right) < domain_size:
                    return block

        return cycle_walk((cycle_walk(value, True) + self.step) % domain_size, False)

    def symbols(
        self,
        tweak: str,
        values: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
    ) -> list[Symbol]:
        """Map ``values`` to another sequence in which each symbol comes from the alphabet for its position."""
        encoded = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            encoded = encoded * len(alphabet) + alphabet.index(value)
        encoded = self.number(tweak, encoded, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            encoded, symbol_index = divmod(encoded, len(alphabet))
            permuted.append(alphabet[symbol_index])
        return permuted[::-1]
