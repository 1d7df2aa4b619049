"""Deterministic pseudo-random numbers derived by hashing a row's key.

Unlike `rand()`, the values are stable across row reordering, repartitioning and task retries.
Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def random_hash(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash, which is collision-free for a single bigint key."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_hash(salt, *keys, seed=seed), 11) / float(1 << 53)
