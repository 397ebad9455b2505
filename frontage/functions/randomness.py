"""Deterministic pseudo-random values derived from a hash of the row key.

``rand`` and ``randomSplit`` can change with partitioning and task retries. Hashing the key keeps
splits and imputed values reproducible across runs and clusters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
HOLDOUT_FRACTION = 0.2


def uniform(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1). Different salts produce independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def held_out(key: str, seed: int = SEED) -> Column:
    """Check whether a row is in the holdout set (about 20% of rows), which is excluded from training."""
    return uniform("held out", key, seed=seed) < HOLDOUT_FRACTION
