"""Keyed permutations of any finite domain, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """Cyclic shift by ``step`` positions within a secret, keyed ordering of the domain.

    The shift prevents a value from being its own pseudonym, and negating ``step`` inverts it.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def of_number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``. Each tweak gives an independent permutation."""
        modulus = math.isqrt(size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )

        def round_function(round_number: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update((half << 8 | round_number).to_bytes(num_bytes + 1))
            return int.from_bytes(state.digest(num_bytes + 8))

        def encrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_number in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_number, right)) % modulus,
                )
            number = left * modulus + right
            return number if number < size else encrypt(number)

        def decrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_number in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_number, left)
                ) % modulus, left
            number = left * modulus + right
            return number if number < size else decrypt(number)

        return decrypt((encrypt(value) + self.step) % size)

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a symbol sequence as one mixed-radix number, preserving each symbol's alphabet.

        Symbols that are not in any alphabet are left unchanged.
        """
        symbol_alphabets = [
            next((a for a in alphabets if symbol in a), [symbol]) for symbol in symbols
        ]
        value = 0
        for symbol, alphabet in zip(symbols, symbol_alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, symbol_alphabets)), tweak)
        permuted = []
        for alphabet in reversed(symbol_alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
