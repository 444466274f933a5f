"""Grouped summaries: shares of a total and multi-dimension breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_grand_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of an already grouped (small) result."""
    return df.withColumn(out, F.sum(value).over(Window.partitionBy()))


def breakdown(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    measures: Sequence[Column],
    dimension_col: str = "dimension",
    value_col: str = "value",
) -> DataFrame:
    """One row per (dimension, value) for several groupings in one scan.

    Each input row is expanded into one (dimension, value) pair per dimension,
    then a single aggregation runs; partial aggregation happens before the
    shuffle, so a hot value costs one row per task, not one row per event.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias(dimension_col), value.cast("string").alias(value_col))
            for name, value in dimensions.items()
        ]
    )
    expanded = df.select("*", F.inline(pairs))
    return expanded.groupBy(dimension_col, value_col).agg(*measures)
