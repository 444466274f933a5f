"""Linking order timings to shifts: add, fill and rename a shift column.

Timings arrive without a usable shift key. The link is made in three steps —
add an all-NULL column, fill it with a drawn shift code, rename it to
``shift_id`` — and then persisted as a new table version. The draw hashes a
seed with the order id, so reruns and retried tasks give the same codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.codes import hashed_draw, padded_code
from opsight.operators.joins import join_dimension

TIMING_COLUMNS = ["order_id", "order_type", "prep_time", "wait_time"]
DEFAULT_SEED = 20230101


def add_shift_column(om: DataFrame) -> DataFrame:
    """Timings (any old shift_id discarded) with a new all-NULL text column shift_time."""
    return om.select(*TIMING_COLUMNS).withColumn("shift_time", F.lit(None).cast("string"))


def backfill_shift_codes(df: DataFrame, n: int = 9, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fill shift_time with 'S001'..'S<n>', drawn uniformly per order_id from ``seed``."""
    return df.withColumn("shift_time", padded_code(hashed_draw("order_id", n, seed)))


def rename_shift_column(df: DataFrame) -> DataFrame:
    """Rename shift_time to shift_id so the timings join to shifts."""
    return df.withColumnRenamed("shift_time", "shift_id")


def shift_link_check(df: DataFrame, sm: DataFrame) -> DataFrame:
    """The workload level of every linked timing row (one row per joined row)."""
    return join_dimension(df, sm, "shift_id").select("workload_level")


def link_timings_to_shifts(om: DataFrame, n: int = 9, seed: int = DEFAULT_SEED) -> DataFrame:
    """add_shift_column, backfill_shift_codes and rename_shift_column in one pass."""
    return rename_shift_column(backfill_shift_codes(add_shift_column(om), n, seed))


# Reference statement (DuckDB) for the first step; the drawn codes have no fixed value.

ADD_SHIFT_COLUMN_SQL = """
SELECT order_id, order_type, prep_time, wait_time, CAST(NULL AS VARCHAR) AS shift_time
FROM operational_metrics
"""
