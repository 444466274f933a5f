"""Distributed running totals and lags equal the single-task window, bucket edges included."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opsight.operators.ordered import running_sum, with_lags


def _keys(n, seed):
    rng = random.Random(seed)
    # Clustered ids with gaps, so some buckets are empty and some hold one row.
    keys = set()
    while len(keys) < n:
        keys.add(rng.choice([rng.randint(0, 50), rng.randint(10_000, 10_100), rng.randint(1, 10**12)]))
    return sorted(keys)


@pytest.mark.parametrize("buckets", [1, 3, 16, 500, 2000])
def test_running_sum_matches_plain_window(spark, buckets):
    rng = random.Random(buckets)
    rows = [(k, None if rng.random() < 0.2 else Decimal(rng.randint(-500, 900)) / 100) for k in _keys(300, buckets)]
    rows.append((None, Decimal("1.25")))  # a NULL key sorts first
    df = spark.createDataFrame(rows, "k long, v decimal(10,2)")
    got = running_sum(df, "k", "v", "total", buckets)
    want = df.withColumn("total", F.sum("v").over(Window.orderBy(F.asc_nulls_first("k"))))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_running_sum_all_null_prefix(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, None)], "k long, v int")
    got = {r.k: r.total for r in running_sum(df, "k", "v", "total", 4).collect()}
    assert got == {1: None, 2: None, 3: 5, 4: 5}


@pytest.mark.parametrize("buckets", [1, 2, 7, 64, 400, 2000])
@pytest.mark.parametrize("descending", [True, False])
def test_lags_match_plain_window(spark, buckets, descending):
    rng = random.Random(buckets * 2 + descending)
    rows = [(k, rng.randint(-5, 50), rng.choice([None, rng.randint(0, 3)])) for k in _keys(200, buckets)]
    df = spark.createDataFrame(rows, "k long, s long, c long")
    got = with_lags(df, "k", ["s", "c"], 2, descending, buckets)
    order = F.desc("k") if descending else F.asc("k")
    w = Window.orderBy(order)
    want = df.select(
        "*",
        F.lag("s", 1).over(w).alias("s_lag1"),
        F.lag("s", 2).over(w).alias("s_lag2"),
        F.lag("c", 1).over(w).alias("c_lag1"),
        F.lag("c", 2).over(w).alias("c_lag2"),
    )
    cols = ["k", "s", "c", "s_lag1", "s_lag2", "c_lag1", "c_lag2"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_moving_average_example(spark):
    """Orders 1..4 with waits 10, 20, 30, 40 give 20, 30, 35, 40."""
    from opsight.plans.windows import moving_average_wait

    om = spark.createDataFrame([(i, w) for i, w in [(1, 10), (2, 20), (3, 30), (4, 40)]], "order_id long, wait_time int")
    od = spark.createDataFrame([(i,) for i in [1, 2, 2, 3, 4]], "order_id long")
    got = {r.order_id: r.moving_average_wait_time for r in moving_average_wait(om, od, buckets=2).collect()}
    assert got == {1: 20.0, 2: 30.0, 3: 35.0, 4: 40.0}


def test_clustered_keys_still_fill_buckets_evenly(spark):
    from opsight.operators.ordered import with_range_bucket

    # Most keys sit in one narrow cluster far from the rest.
    keys = list(range(0, 1000)) + list(range(10**12, 10**12 + 30_000))
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    sizes = [r["count"] for r in with_range_bucket(df, "k", 32).groupBy("_bucket").count().collect()]
    assert max(sizes) <= 3 * len(keys) / 32


def test_many_cut_points_keep_buckets_in_key_order(spark):
    from opsight.operators.ordered import with_range_bucket

    keys = list(range(0, 20_000, 3)) + [2**62, 2**62 + 1, -(2**62)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k long")
    cuts = list(range(0, 20_000, 7))
    rows = sorted(with_range_bucket(df, "k", 0, cuts).collect(), key=lambda r: (r.k is not None, r.k or 0))
    assert rows[0].k is None and rows[0]["_bucket"] == -1
    buckets = [r["_bucket"] for r in rows[1:]]
    assert buckets == sorted(buckets)  # contiguous and ordered with the key
    assert len(set(buckets)) > 2000
