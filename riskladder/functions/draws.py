"""Deterministic random numbers generated by hashing row keys.

Unlike ``rand()``, the values are stable across runs, repartitioning and task retries. Different streams are
independent of each other.
"""

from hashlib import blake2b

import numpy as np

from riskladder.functions.sql import literal

_MANTISSA_BITS = 53

# The increment of the SplitMix64 generator, and the shifts and multipliers of its mixing function.
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_STAGES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def random_int64(stream: str, seed: int, *keys: str) -> str:
    """Return SQL for a uniform 64-bit integer per key. Distinct values of a single integer key never collide."""
    return f"xxhash64({literal(stream)}, {seed}, {', '.join(keys)})"


def uniform(stream: str, seed: int, *keys: str) -> str:
    """Return SQL for a uniform double in [0, 1) per key."""
    bits = f"shiftrightunsigned({random_int64(stream, seed, *keys)}, {64 - _MANTISSA_BITS})"
    return f"({bits} / {literal(2.0**_MANTISSA_BITS)})"


def random_index(upper_bound: str, stream: str, seed: int, *keys: str) -> str:
    """Return SQL for a uniform integer in [0, ``upper_bound``) per key."""
    return f"pmod({random_int64(stream, seed, *keys)}, {upper_bound})"


def uniform_array(keys: np.ndarray, *stream: int | str) -> np.ndarray:
    """Return a uniform float in [0, 1) per 64-bit key, for use on executors. Streams are independent."""
    state = keys.view(np.uint64) * _SPLITMIX_STEP
    state += int.from_bytes(blake2b(repr(stream).encode(), digest_size=8).digest())
    for shift, multiplier in _SPLITMIX_STAGES:
        state ^= state >> shift
        state *= multiplier
    state >>= 64 - _MANTISSA_BITS
    return state.view(np.int64) * 2.0**-_MANTISSA_BITS
