"""Deterministic code assignment.

A uniformly drawn shift code must not change when a task is retried or the data
is repartitioned, so the draw is a hash of a seed and the row's key instead of
``rand()``: equal keys always get equal codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_draw(key, n: int, seed: int) -> Column:
    """A number in 1..n drawn uniformly from the 64-bit hash of (seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), k), F.lit(n)) + 1


def padded_code(number: Column, prefix: str = "S", width: int = 3) -> Column:
    """``prefix`` followed by ``number`` left-padded with zeros, e.g. S007."""
    return F.concat(F.lit(prefix), F.lpad(number.cast("string"), width, "0"))
