"""Waiting times: percentiles from stored daily summaries, and a model that predicts waits."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.codes import hashed_draw
from opsight.functions.datetime_text import parse_clock_12h, parse_us_date
from opsight.operators.joins import join_dimension
from opsight.plans.links import timings_with_shifts

# Size of a quantile sketch. Its ranks are off by less than 0.7 % of the waits it covers.
SKETCH_SIZE = 400

# Waits in minutes that a model learns from; others are taken for errors.
LEARNED_WAITS = (0, 120)
HELD_OUT_PERCENT = 20
FEATURES = ["kind", "shift", "kind_in_shift", "hour", "lines"]


def wait_summaries(om: DataFrame, od: DataFrame, sm: DataFrame) -> DataFrame:
    """Waits per order date and shift period as a count and a quantile sketch of a few kilobytes.

    Covers timings with a known shift and a wait of 0 or more. The date is the earliest valid
    one among the order's lines, NULL without any.
    """
    dates = od.groupBy("order_id").agg(F.min(parse_us_date("order_date")).alias("order_date"))
    timed = timings_with_shifts(om.where("wait_time >= 0").select("order_id", "wait_time", "shift_id"), sm.select("shift_id", "shift_time"))
    return (
        timed.join(dates, "order_id", "left")
        .groupBy("order_date", "shift_time")
        .agg(F.count(F.lit(1)).alias("waits"), F.kll_sketch_agg_bigint(F.col("wait_time").cast("long"), SKETCH_SIZE).alias("sketch"))
    )


def wait_percentiles(summaries: DataFrame) -> DataFrame:
    """Waits per month and shift period with their median and 95th percentile, from ``wait_summaries``."""
    months = summaries.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "shift_time").agg(
        F.sum("waits").alias("waits"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )

    def quantile(share: float):
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")

    return months.select("month", "shift_time", "waits", quantile(0.5).alias("median_wait"), quantile(0.95).alias("p95_wait"))


def known_on_arrival(om: DataFrame, od: DataFrame, sm: DataFrame) -> DataFrame:
    """Timings with what is known when an order comes in: its type, shift, hour and number of lines.

    Types are compared without case, spaces and hyphens. What is missing or unknown stays NULL.
    """
    lines = od.groupBy("order_id").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("lines"),
        F.substring(F.min(parse_clock_12h("order_time")), 1, 2).alias("hour"),
    )
    shifts = sm.select("shift_id", F.col("shift_id").alias("shift")).distinct()
    kind = F.nullif(F.translate(F.lower("order_type"), " -", ""), F.lit(""))
    return (
        join_dimension(om, shifts, "shift_id", "left")
        .withColumn("kind", kind)
        .withColumn("kind_in_shift", F.concat("kind", F.lit(" "), "shift"))
        .join(lines, "order_id", "left")
    )


def held_out(seed: int):
    """True for about a fifth of the order ids, drawn from the seed and the id alone."""
    return hashed_draw("order_id", 100, seed) <= HELD_OUT_PERCENT


def fit_wait_model(known: DataFrame) -> PipelineModel:
    """A model that adds ``predicted_wait`` in minutes to rows of ``known_on_arrival``.

    A linear model of the logarithm of the wait, whose prediction is a typical wait rather than one
    drawn up by a few very long ones. Features are hashed into a fixed number of places, so
    unforeseen order types and shifts need no dictionary. One pass over the rows fits it.
    """
    low, high = LEARNED_WAITS
    learned = known.where(F.col("wait_time").between(low, high)).withColumn("log_wait", F.log1p(F.col("wait_time").cast("double")))
    if learned.isEmpty():
        raise ValueError(f"no waits from {low} to {high} minutes to learn from")
    minutes = f"least(greatest(exp(predicted_log) - 1, {low}D), {high}D)"
    stages = [
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=512),
        LinearRegression(labelCol="log_wait", predictionCol="predicted_log", solver="normal", regParam=1e-4),
        SQLTransformer(statement=f"SELECT *, {minutes} AS predicted_wait FROM __THIS__"),
    ]
    return Pipeline(stages=stages).fit(learned)
