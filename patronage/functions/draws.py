"""Deterministic random values derived from a seeded hash of the row key.

Unlike ``rand``, they are stable across repartitioning and task retries, so reruns and executor loss do not affect results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def random_fraction(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, salt, seed), 11) / float(1 << 53)
