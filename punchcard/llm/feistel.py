"""Keyed permutations for format-preserving encryption."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """A keyed permutation of a finite domain.

    A Feistel network permutes the domain, and each value maps to the next in the permuted order, so
    there are no fixed points even in small domains. ``backwards`` selects the inverse mapping.
    """

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def number(self, domain: str, value: int, size: int) -> int:
        """Permute an integer in ``[0, size)``. Each ``domain`` has its own permutation."""
        keyed_hash = hashlib.shake_256(self._key + f"{domain}:{size:x}:".encode())
        position = _permute(keyed_hash, value, size, 1)
        return _permute(keyed_hash, (position + self._step) % size, size, -1)

    def choices(
        self, domain: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Permute a sequence of symbols, one per alphabet, as a single mixed-radix integer."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(domain, value, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def digits(self, domain: str, digits: str) -> str:
        """Map a digit string to a different one of the same length."""
        return str(self.number(domain, int(digits), 10 ** len(digits))).zfill(
            len(digits)
        )


def _permute(keyed_hash, value: int, size: int, direction: int) -> int:
    """Run the Feistel network with cycle walking over the smallest square covering the domain."""
    modulus = math.isqrt(size - 1) + 1
    while True:
        halves = list(divmod(value, modulus))
        for round_index in range(_ROUNDS)[::direction]:
            target_half = round_index % 2
            round_hash = keyed_hash.copy()
            round_hash.update(b"%d:%x" % (round_index, halves[1 - target_half]))
            mask = int.from_bytes(
                round_hash.digest(modulus.bit_length() // 8 + 9), "big"
            )
            halves[target_half] = (halves[target_half] + direction * mask) % modulus
        value = halves[0] * modulus + halves[1]
        if value < size:
            return value
