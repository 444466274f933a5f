"""Raw date and clock parsing, exact rounding and code draws on hand-built values."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from opsight.functions.codes import hashed_draw, padded_code
from opsight.functions.datetime_text import parse_clock_12h, parse_us_date
from opsight.functions.exact import ratio_half_up


def test_us_dates(spark):
    cases = [
        ("1/2/23", datetime.date(2023, 1, 2)),
        ("01/02/23", datetime.date(2023, 1, 2)),
        ("12/31/25", datetime.date(2025, 12, 31)),
        ("2/29/24", datetime.date(2024, 2, 29)),
        ("3/4/99", datetime.date(1999, 3, 4)),
        ("3/4/70", datetime.date(1970, 3, 4)),
        ("3/4/69", datetime.date(2069, 3, 4)),
        ("3/4/00", datetime.date(2000, 3, 4)),
        ("2/30/24", None),  # impossible day
        ("2/29/23", None),  # not a leap year
        ("13/1/23", None),  # month 13
        ("0/1/23", None),
        ("31/12/23", None),  # day-first
        ("2023-01-02", None),  # ISO text
        ("1/2/2023", None),  # four-digit year
        ("", None),
        (" 1/2/23", None),
        ("1/2/23 ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(parse_us_date("raw")).collect()]
    assert got == [want for _, want in cases]


def test_clock_times(spark):
    cases = [
        ("12:53:21 PM", "12:53:21"),
        ("12:05:00 AM", "00:05:00"),
        ("1:02:03 AM", "01:02:03"),
        ("01:02:03 PM", "13:02:03"),
        ("11:59:59 PM", "23:59:59"),
        ("14:05:00", None),  # 24-hour clock
        ("13:05:00 PM", None),
        ("0:05:00 AM", None),
        ("1:60:00 AM", None),
        ("1:05:00 am", None),
        ("1:05:00AM", None),
        ("1:5:00 AM", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(parse_clock_12h("raw")).collect()]
    assert got == [want for _, want in cases]


def test_ratio_half_up_rounds_exact_halves_away_from_zero(spark):
    cases = [
        (201, 200, 2, 1.01),  # 1.005: a double would round down
        (1, 8, 2, 0.13),  # 0.125
        (-1, 8, 2, -0.13),
        (1, -8, 2, -0.13),
        (2, 3, 2, 0.67),
        (5, 2, 0, 3.0),
        (-5, 2, 0, -3.0),
        (0, 7, 2, 0.0),
        (1, 0, 2, None),
        (None, 3, 2, None),
    ]
    df = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n long, d long")
    rows = df.select(*[ratio_half_up(F.col("n"), F.col("d"), p).alias(f"p{i}") for i, (_, _, p, _) in enumerate(cases)]).collect()
    got = [rows[i][i] for i in range(len(cases))]
    assert got == [want for _, _, _, want in cases]


def test_hashed_draw_is_stable_and_in_range(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "order_id")
    a = df.select("order_id", padded_code(hashed_draw("order_id", 9, 7)).alias("code"))
    b = df.repartition(13).select("order_id", padded_code(hashed_draw("order_id", 9, 7)).alias("code"))
    assert sorted(a.collect()) == sorted(b.collect())
    codes = {r[0] for r in a.select("code").distinct().collect()}
    assert codes == {f"S{i:03d}" for i in range(1, 10)}
