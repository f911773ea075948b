"""Deterministic sampling based on a seeded hash of the row key.

Unlike ``rand()``, the results do not depend on row order or partitioning, and are stable across
task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def ticket(key: Column, seed: int, salt: str) -> Column:
    """Hash the key to a uniform 64-bit integer, independently for each seed and salt."""
    return xxhash64(xxhash64(key.cast("string")), lit(f"{salt}:{seed}"))


def bernoulli_mask(
    key: Column, fraction: float, seed: int, salt: str = "holdout"
) -> Column:
    """Return true with probability ``fraction``, independently for each key."""
    return shiftrightunsigned(ticket(key, seed, salt), 11) < int(fraction * 2**53)
