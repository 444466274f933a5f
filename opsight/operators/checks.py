"""Data-quality checks: duplicate keys, ranges, conflicting values, key rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_repeated(df: DataFrame, key: str, count_name: str, min_count: int = 2) -> DataFrame:
    """One row per ``key`` value found on at least ``min_count`` rows, with that count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def keys_with_many_values(
    df: DataFrame, key: str, value: str, count_name: str, more_than: int
) -> DataFrame:
    """Keys whose number of non-NULL ``value`` entries exceeds ``more_than``."""
    return (
        df.groupBy(key)
        .agg(F.count(value).alias(count_name))
        .where(F.col(count_name) > more_than)
    )


def outside_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose ``column`` lies outside [low, high]; NULL is not flagged."""
    c = F.col(column)
    return df.where((c < low) | (c > high))


def conflicting_values(
    df: DataFrame, key: str, value: str, rows_name: str, values_name: str
) -> DataFrame:
    """Keys on several rows carrying more than one distinct non-NULL ``value``."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(rows_name),
            F.count_distinct(value).alias(values_name),
        )
        .where((F.col(rows_name) > 1) & (F.col(values_name) > 1))
    )


def uniqueness_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: non-NULL ``key`` values minus distinct ones (surplus rows per key)."""
    return df.agg((F.count(key) - F.count_distinct(key)).alias("violations"))


def orphan_references(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """One row: rows of ``df`` whose non-NULL ``key`` matches no ``ref_key`` in ``ref``."""
    refs = ref.select(F.col(ref_key).alias("_ref"))
    orphans = df.where(F.col(key).isNotNull()).join(refs, F.col(key) == F.col("_ref"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations"))
