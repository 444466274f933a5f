"""Typing raw order lines: US date text to a date, 12-hour clock text to HH:mm:ss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_clock_12h, parse_us_date


def type_order_lines(od: DataFrame) -> DataFrame:
    """One typed row per raw line; malformed dates and times become NULL, no row is dropped."""
    return od.select(
        "order_details_id",
        "order_id",
        parse_us_date("order_date").alias("order_date"),
        parse_clock_12h("order_time").alias("order_time"),
        "item_id",
    )


def type_order_lines_observed(od: DataFrame, observation: Observation) -> DataFrame:
    """``type_order_lines`` that also counts, while it runs, how many values became NULL.

    After an action on the result, ``observation.get`` holds: lines,
    null_dates and null_times (NULL after typing), and malformed_dates and
    malformed_times (text present but not a valid value). Counting happens in
    the same pass as the action, with no second scan.
    """
    staged = od.select(
        "*",
        parse_us_date("order_date").alias("_date"),
        parse_clock_12h("order_time").alias("_time"),
    )
    observed = staged.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_date").isNull()).alias("null_dates"),
        F.count_if(F.col("_time").isNull()).alias("null_times"),
        F.count_if(F.col("order_date").isNotNull() & F.col("_date").isNull()).alias("malformed_dates"),
        F.count_if(F.col("order_time").isNotNull() & F.col("_time").isNull()).alias("malformed_times"),
    )
    return observed.select(
        "order_details_id",
        "order_id",
        F.col("_date").alias("order_date"),
        F.col("_time").alias("order_time"),
        "item_id",
    )
