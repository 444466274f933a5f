"""Running totals and neighbour lookups over a globally ordered key, without one task.

``SUM(x) OVER (ORDER BY k)`` or ``LAG`` with no ``PARTITION BY`` makes Spark pull
every row into a single task. Here the key range is cut into contiguous
buckets. Each bucket is handled by an ordinary partitioned window, and only
a bounded summary crosses buckets:

* running totals add the sum of all earlier buckets (one row per bucket);
* lags recompute the first rows of every bucket from the few edge rows of
  all buckets (at most ``2 * lags`` rows per bucket).

Buckets are cut at approximate percentiles of the key, fetched once and then used as literals: buckets hold similar numbers
of rows however the keys cluster, and the assignment is a pure function of
those literals, so it survives task retries. Any cut points give correct
results (buckets only need to be contiguous and ordered), so callers may take
them from a cheap superset such as the raw key column of a source table.
The key must be unique per row (or per group of a partitioned total); a NULL key sorts first ascending and last
descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def default_buckets(spark: SparkSession) -> int:
    """Four buckets per shuffle partition, at least 64."""
    return max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def key_cuts(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Sorted, distinct cut points splitting integral ``key`` into about ``buckets`` parts.

    Percentiles are taken within hash groups of the key, one per shuffle partition, so that
    no task merges the summaries of the whole table. The median over the groups is the cut.
    """
    if buckets <= 1:
        return []
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    value, shares = F.col(key).cast("long"), [i / buckets for i in range(1, buckets)]
    per_group = df.groupBy(F.pmod(F.xxhash64(value), F.lit(groups)).alias("_group")).agg(
        F.percentile_approx(value, shares, 10 * buckets).alias("_cuts")
    )
    cuts = per_group.select(F.posexplode("_cuts").alias("_place", "_cut")).groupBy("_place")
    return sorted({row[1] for row in cuts.agg(F.percentile_approx("_cut", 0.5)).collect()})


def with_range_bucket(df: DataFrame, key: str, buckets: int, cuts: list[int] | None = None) -> DataFrame:
    """Add ``_bucket``: contiguous key ranges numbered 0.. in key order; NULL key is -1.

    ``cuts`` are cut points; they default to percentiles of the key in ``df``. A binary
    search finds the bucket, comparing as doubles. Turning longs into doubles keeps their
    order (ties at most merge neighbours), so buckets stay contiguous and ordered.
    """
    from pyspark.ml.feature import Bucketizer

    cuts = key_cuts(df, key, buckets) if cuts is None else cuts
    splits = [float("-inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")]
    staged = df.withColumn("_key_double", F.coalesce(F.col(key).cast("double"), F.lit(0.0)))
    searched = Bucketizer(splits=splits, inputCol="_key_double", outputCol="_searched").transform(staged)
    bucket = F.when(F.col(key).isNull(), F.lit(-1).cast("long")).otherwise(F.col("_searched").cast("long"))
    return searched.withColumn(_BUCKET, bucket).drop("_key_double", "_searched")


def running_sum(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    buckets: int,
    cuts: list[int] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows with key <= this key (NULLs skipped).

    Equals ``SUM(value) OVER (PARTITION BY within ORDER BY key)`` for a key that is unique
    there; NULL while no value has been summed. Columns in ``within`` hold no NULLs.
    """
    b = with_range_bucket(df, key, buckets, cuts)
    # Keys are unique, so a ROWS frame equals the default RANGE frame and skips peer checks.
    in_bucket = Window.partitionBy(*within, _BUCKET).orderBy(F.col(key).asc_nulls_first())
    local = F.sum(value).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = b.groupBy(*within, _BUCKET).agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.partitionBy(*within).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*within, _BUCKET, F.sum("_bucket_total").over(earlier).alias("_offset"))
    # Without ``within`` at most buckets + 1 rows: bounded by construction, safe to broadcast.
    offsets = offsets if within else F.broadcast(offsets)
    joined = b.withColumn("_local", local).join(offsets, [*within, _BUCKET], "left")
    total = F.coalesce(F.col("_local") + F.col("_offset"), F.col("_local"), F.col("_offset"))
    return joined.withColumn(out, total).drop(_BUCKET, "_local", "_offset")


def with_lags(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    lags: int,
    descending: bool,
    buckets: int,
    cuts: list[int] | None = None,
) -> DataFrame:
    """Add ``<c>_lag<i>`` for i in 1..lags: the value ``i`` rows earlier in key order.

    Equals ``LAG(c, i) OVER (ORDER BY key [DESC])``; NULL where no such row.
    """
    b = with_range_bucket(df, key, buckets, cuts)
    key_order: Column = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first()
    bucket_order: Column = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    in_bucket = Window.partitionBy(_BUCKET).orderBy(key_order)
    lag_names = [f"{c}_lag{i}" for c in columns for i in range(1, lags + 1)]

    local = b.select(
        "*",
        F.row_number().over(in_bucket).alias("_pos"),
        # True on the last ``lags`` rows of a bucket: no row ``lags`` further on.
        F.lead(F.lit(1), lags).over(in_bucket).isNull().alias("_tail"),
        *[F.lag(c, i).over(in_bucket).alias(f"{c}_lag{i}") for c in columns for i in range(1, lags + 1)],
    )

    # Edge rows: the first and last ``lags`` rows of every bucket.
    edges = local.where((F.col("_pos") <= lags) | F.col("_tail"))
    across = Window.orderBy(bucket_order, key_order)
    fixed = edges.select(
        F.col(key).alias("_fix_key"),
        "_pos",
        *[F.lag(c, i).over(across).alias(f"_fix_{c}_lag{i}") for c in columns for i in range(1, lags + 1)],
    ).where(F.col("_pos") <= lags).drop("_pos")

    # ``fixed`` holds at most ``lags`` rows per bucket: bounded, safe to broadcast.
    out = local.join(F.broadcast(fixed), local[key].eqNullSafe(fixed["_fix_key"]), "left")
    head = F.col("_pos") <= lags
    for name in lag_names:
        out = out.withColumn(name, F.when(head, F.col(f"_fix_{name}")).otherwise(F.col(name)))
    return out.drop(_BUCKET, "_pos", "_tail", "_fix_key", *[f"_fix_{n}" for n in lag_names])
