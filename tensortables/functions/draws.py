"""Deterministic pseudo-random numbers.

Each value is derived from a hash of a seed and key columns. Unlike ``rand(seed)``, it does not
depend on partitioning or on other rows, so task retries and reruns produce the same value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform(
    seed: int, *keys: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Sample from the uniform distribution on ``[low, high)``."""
    if not low < high or not math.isfinite(high - low):
        raise ValueError(f"[{low}, {high}) is not a finite, non-empty interval")
    bits = F.shiftrightunsigned(
        F.xxhash64(_long_literal(seed), *keys), 64 - _FRACTION_BITS
    )
    sample = low + (high - low) * (bits * 2.0**-_FRACTION_BITS)
    return F.least(sample, F.lit(math.nextafter(high, low)))


def normal(
    seed: int, *keys: Column | str, mean: float = 0.0, deviation: float = 1.0
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform (1958)."""
    if not deviation >= 0:
        raise ValueError(
            f"the standard deviation must not be negative, got {deviation}"
        )
    radius = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, F.lit("radius"), *keys)))
    angle = uniform(seed, F.lit("angle"), *keys, high=math.tau)
    return mean + deviation * radius * F.cos(angle)


def shuffle_key(seed: int, epoch: int, row_id: Column) -> Column:
    """Return a sort key that orders integer IDs pseudo-randomly for a given seed and epoch.

    The hash is one-to-one on 64-bit integers, so distinct IDs never collide.
    """
    return F.xxhash64(_long_literal(seed), _long_literal(epoch), row_id.cast("bigint"))


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
