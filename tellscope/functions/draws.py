"""Deterministic pseudo-random values derived from row keys.

Hashing instead of using a random generator keeps samples, splits and augmentations reproducible
regardless of row order, partitioning or executor loss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, salt: Column | str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(draw(seed, salt, *keys), 11) / float(1 << 53)
