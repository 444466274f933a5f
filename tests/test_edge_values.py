"""Values at the edge of what the tables can hold."""

from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_clock_12h, parse_us_date
from opsight.operators.joins import fits_broadcast
from opsight.plans.conditions import wait_exceeds_prep


def test_text_with_a_trailing_line_break_is_not_a_date_or_time(spark):
    texts = spark.createDataFrame([(f"1/2/23{end}", f"1:02:03 PM{end}") for end in ("\n", "\r\n", "")], "day string, time string")
    rows = texts.select(parse_us_date("day").cast("string"), parse_clock_12h("time")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), ("2023-01-02", "13:02:03")]


def test_wait_at_the_limit_of_an_integer(spark):
    rows = spark.createDataFrame([(1, -5, 2**31 - 1)], "order_id long, prep_time int, wait_time int")
    assert wait_exceeds_prep(rows).count() == 1


def test_few_wide_rows_are_not_broadcast(spark):
    wide = spark.range(5).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_broadcast(wide)
    assert not fits_broadcast(wide, max_bytes=2000)
