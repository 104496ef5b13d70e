"""Repeatable per-row random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def seeded_uniform(seed: int, salt: str, *keys) -> Column:
    """A uniform number in [0, 1) that depends only on seed, salt and the row's key.

    The value is a 64-bit hash of ``(salt, seed, keys)`` reduced to 53 bits, so it
    does not depend on partitioning, task order or retries: a recomputed partition
    draws the same numbers.  Rows with equal keys draw the same number.  Each
    operator uses its own salt so that draws of different steps are independent.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)
