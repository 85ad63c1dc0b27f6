"""Keyed permutations of any integer range, using a Feistel network with cycle walking (Black and Rogaway 2002)."""

from dataclasses import dataclass
from hashlib import shake_256
from math import isqrt

N_ROUNDS = 10


@dataclass(frozen=True, repr=False)
class Permutation:
    """A family of keyed permutations, one per range and label. Set ``backwards`` to get their inverses."""

    key: bytes
    backwards: bool = False

    def __call__(self, value: int, size: int, label: str) -> int:
        """Return the successor of ``value`` in a key-dependent cyclic ordering of ``range(size)``.

        Unlike the underlying cipher, this is a single cycle: it has no fixed points for ``size > 1``, and applying it
        until a predicate holds (cycle walking) permutes the values that satisfy the predicate.
        """
        position = self._cipher(value, size, label, inverse=False)
        return self._cipher(
            (position + (-1 if self.backwards else 1)) % size, size, label, inverse=True
        )

    def _cipher(self, value: int, size: int, label: str, inverse: bool) -> int:
        modulus = isqrt(size - 1) + 1
        prefix = f"{len(self.key)}:".encode() + self.key + f"{label}:{size}:".encode()

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                shake_256(prefix + f"{round_idx}:{half}".encode()).digest(
                    modulus.bit_length() // 8 + 16
                )
            )

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(N_ROUNDS):
                if inverse:
                    left, right = (
                        right - round_function(N_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            if (value := left * modulus + right) < size:
                return value
