"""Deterministic pseudo-random column expressions.

Each value is a hash of a seed and the row's key. Unlike ``rand()``, it does not depend on row order
or partitioning, so a task retried after an executor failure produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. It is collision-free for a single integer key."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)`` for each key."""
    bits = F.shiftrightunsigned(seeded_hash(seed, *keys), 64 - _DOUBLE_BITS)
    return bits / float(1 << _DOUBLE_BITS)


def choice(n_options: Column, seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random integer in ``[0, n_options)`` for each key."""
    return F.pmod(seeded_hash(seed, *keys), n_options)
