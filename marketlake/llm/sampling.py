"""Bounded samples for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53


def seeded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows by hashing their unique ``id``, independent of partitioning.

    Prefilters to about twice ``size`` rows, since every task would otherwise emit ``size`` rows for the limit.
    """
    hash_fraction = (
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    return (
        df.filter(hash_fraction * df.count() < 2 * size + 100)
        .orderBy(hash_fraction, "id")
        .limit(size)
    )
