"""Joins with a checked broadcast and the null-aware ``NOT IN`` anti join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables (menu, shifts) are broadcast only below both of these.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    Reads no more than max_rows + 1 rows, anew each time, so a table that grows is noticed.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its size is checked to be small.

    Beyond the bounds the hint is left off and Spark plans a shuffle join (or AQE
    re-plans from runtime statistics), so a dimension that grows never floods
    the executors' memory.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def dealt(df: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """``df`` shuffled by ``keys`` before it is grouped, for keys with few rows each.

    Grouping first where the rows are read would keep a sum for nearly every row that a task
    reads, however large its file is. After the shuffle a task holds only its share of the keys.
    The session's number of partitions is kept: merged by their compressed size, which is far
    below that of the sums, they would fill a task again. ``times`` as many partitions suit
    steps that hold more than one entry for a row.
    """
    return df.repartition(times * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table to a dimension table, broadcasting the dimension when small."""
    return fact.join(small_side(dim, max_rows), on, how)


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` kept by SQL ``key NOT IN (SELECT right_key FROM right)``.

    Three-valued logic: every row when ``right`` is empty; no row when ``right``
    holds a NULL key; otherwise rows whose key is not NULL and matches nothing.
    Planned as a shuffle anti join plus a one-row summary of ``right``, instead
    of the broadcast null-aware join Spark would pick for the subquery.
    """
    rk = right_key or key
    keys = right.select(F.col(rk).alias("_k"))
    state = keys.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(0))
        .when(F.count_if(F.col("_k").isNull()) > 0, F.lit(2))
        .otherwise(F.lit(1))
        .alias("state")
    ).scalar()
    unmatched = left.join(keys, left[key] == keys["_k"], "left_anti")
    return unmatched.where((state == 0) | ((state == 1) & F.col(key).isNotNull()))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row holding the row count of ``df`` as ``name`` (bigint, 0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def real_text(c) -> Column:
    """True for a value that is neither NULL nor the empty string (spaces count)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")
