"""Top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a distributed partial top-k."""
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str,
    dense: bool = False,
) -> DataFrame:
    """Add a rank (gaps on ties, or dense) of each row within its partition."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w))


def keep_ranks(df: DataFrame, rank_col: str, at_most: int | None = None, equal: int | None = None) -> DataFrame:
    """Rows whose rank is ``<= at_most`` or ``== equal``."""
    r = F.col(rank_col)
    return df.where(r <= at_most) if at_most is not None else df.where(r == equal)


def keep_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its largest non-NULL value (ties kept)."""
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)
