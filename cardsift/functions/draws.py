"""Deterministic pseudo-random values derived from a seeded hash of the row key.

``rand()`` depends on a row's position in its partition, so a task retry or reordered input
can change its result. Hashing the key is reproducible across partitions and runs.
"""

from __future__ import annotations

from cardsift.functions.values import double, text

SEED = 42


def random_key(key: str, salt: str, seed: int = SEED) -> str:
    """Hash a bigint key to a uniform bigint. XXH64 permutes 64-bit values, so distinct keys never collide."""
    return f"xxhash64({seed}L, {text(salt)}, bigint({key}))"


def random_index(key: str, size: int, salt: str, seed: int = SEED) -> str:
    """Hash a key to a uniform integer from 0 to ``size - 1``."""
    return f"pmod({random_key(key, salt, seed)}, {size}L)"


def random_fraction(key: str, salt: str, seed: int = SEED) -> str:
    """Hash a key to a uniform double in [0, 1), using the top 53 bits of the hash."""
    return f"shiftrightunsigned({random_key(key, salt, seed)}, 11) * {double(2.0**-53)}"


def portable_digest(key: str, seed: int = SEED) -> str:
    """Hash a string to a pseudo-random sort key that any system with MD5 can reproduce."""
    return f"md5(concat({key}, ':{seed}'))"
