"""Deterministic pseudo-random values derived from a row's key and a seed.

``rand`` depends on the partitioning, so a retried task or a rewritten file would move rows between splits.
Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_bits(*key: Column | str, seed: int | str = DEFAULT_SEED) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer. Distinct values of a single integer key never collide."""
    return xxhash64(lit(str(seed)), *key)


def uniform(*key: Column | str, seed: int | str = DEFAULT_SEED) -> Column:
    """Hash the key to a uniformly distributed number in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(*key, seed=seed), 11) / float(2**53)
