"""Order-level analyses on small made-up rows, and models judged on orders they never saw."""

from __future__ import annotations

import glob
import os
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from opsight.jobs import orders as order_jobs
from opsight.plans import forecast, orders, waits
from opsight.sources.tables import Tables
from tests.test_semantics import CF, MI, OD, OM, SM


def test_order_facts_keep_orders_of_any_source_and_never_multiply(spark):
    od = spark.createDataFrame(
        [(1, 1, "1/2/23", "1:00:00 PM", 7), (1, 1, "1/2/23", "1:00:00 PM", 7), (2, 1, "1/3/23", "1:00:00 PM", None)], OD
    )
    mi = spark.createDataFrame([(7, "Soup", "Grill", Decimal("2.50")), (7, "Soup of the day", "Grill", Decimal("1.00"))], MI)
    om = spark.createDataFrame([(1, "Dine-in", 4, -1, "S1"), (1, "Dine-in", 6, 10, None), (2, None, None, None, "S9")], OM)
    sm = spark.createDataFrame([("S1", "Night", 3, "Mixed", "Low")], SM)
    cf = spark.createDataFrame([(1, 5, "x"), (1, 5, "x"), (3, 9, "")], CF)
    facts = {r.order_id: r for r in orders.order_facts(od, mi, om, sm, cf).collect()}
    assert tuple(facts[1])[1:] == (None, "13:00:00", "Dine-in", "S1", "Night", 2, Decimal("3.50"), 5.0, 10.0, 2, 5.0, 2)
    assert tuple(facts[2])[1:] == (None, None, None, "S9", None, 0, None, None, None, 0, None, 0)
    assert tuple(facts[3])[1:] == (None, None, None, None, None, 0, None, None, None, 1, None, 0)


def test_order_facts_of_rows_without_an_id_meet_and_stay_apart_from_order_zero(spark):
    od = spark.createDataFrame([(1, None, "1/2/23", "12:00:05 AM", 7), (2, 0, None, "late", 7), (3, 0, None, None, None)], OD)
    mi = spark.createDataFrame([(7, "Soup", "Grill", Decimal("2.50"))], MI)
    om = spark.createDataFrame([(None, "Dine-in", 4, 8, "S1"), (None, "dine-in", 4, 8, "S1")], OM)
    sm = spark.createDataFrame([("S1", "Night", 3, "Mixed", "Low")], SM)
    cf = spark.createDataFrame([(None, 4, None), (None, 4, None), (None, None, " ")], CF)
    facts = {r.order_id: tuple(r)[1:] for r in orders.order_facts(od, mi, om, sm, cf).collect()}
    assert facts == {
        None: (date(2023, 1, 2), "00:00:05", None, "S1", "Night", 1, Decimal("2.50"), 4.0, 8.0, 3, 4.0, 1),
        0: (None, None, None, None, None, 2, Decimal("2.50"), None, None, 0, None, 0),
    }


def test_orders_stay_open_past_midnight_and_close_before_others_open(spark):
    od = spark.createDataFrame(
        [(1, 1, "1/1/23", "11:50:00 PM", 7), (2, 2, "1/2/23", "12:10:00 AM", 7), (3, 3, "1/2/23", "25:10:00 AM", 7)], OD
    )
    om = spark.createDataFrame([(o, None, None, w, None) for o, w in [(1, 5), (1, 20), (2, 1), (3, 9)]], OM)
    got = {r.order_date: tuple(r)[1:] for r in orders.orders_in_progress(od, om).collect()}
    assert got == {date(2023, 1, 1): (1, 1, "23:50:00"), date(2023, 1, 2): (2, 1, "00:00:00")}


def test_streaks_cross_the_ranges_that_tasks_read(spark):
    rng = np.random.default_rng(1)
    complaint = rng.random(3000) < 0.8
    cf = spark.createDataFrame([(i, 1, "late" if bad else None) for i, bad in enumerate(complaint.tolist())], CF)
    om = spark.createDataFrame([(i, None, 1, 1, "S1") for i in range(3000)], OM)
    sm = spark.createDataFrame([("S1", "Night", 3, "Mixed", "Low")], SM)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], complaint, [0]])))
    expected = {(a, b - 1, b - a) for a, b in edges.reshape(-1, 2).tolist()}
    got = orders.complaint_streaks(cf, om, sm).collect()
    assert {(r.first_order_id, r.last_order_id, r.orders) for r in got} == expected
    assert all(r.ranking == 1 + sum(other.orders > r.orders for other in got) for r in got)


def test_items_share_an_order_once(spark):
    od = spark.createDataFrame([(i, o, None, None, m) for i, (o, m) in enumerate([(1, 1), (1, 1), (1, 2), (2, 1), (3, None)])], OD)
    mi = spark.createDataFrame([(1, "a", None, None), (2, "b", None, None)], MI)
    got = orders.items_bought_together(orders.items_in_common_orders(od, mi)).collect()
    assert [tuple(r) for r in got] == [("a", "b", 1, 2, 1, 1.0)]


def test_percentiles_stay_within_the_stated_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    t = Tables(spark, tables_dir)
    dates = waits.wait_summaries(t.operational_metrics, t.order_details, t.staffing_metrics)
    assert dates.groupBy("order_date", "shift_time").count().where("count > 1").isEmpty()
    shown = order_jobs.wait_percentiles(spark, tables_dir).groupBy("shift_time").agg(F.sum("waits").alias("waits")).collect()
    known = t.operational_metrics.join(t.staffing_metrics, "shift_id").where("wait_time >= 0")
    assert {tuple(r) for r in shown} == {tuple(r) for r in known.groupBy("shift_time").count().collect()}
    # One month of made-up waits, each found once.
    om = spark.createDataFrame([(i, None, None, i, "S1") for i in range(20_000)], OM)
    sm = spark.createDataFrame([("S1", "Night", 3, "Mixed", "Low")], SM)
    od = spark.range(20_000).select(
        "id", F.col("id").alias("order_id"), F.concat(F.lit("1/"), F.col("id") % 31 + 1, F.lit("/23")).alias("order_date"),
        F.lit(None).cast("string").alias("order_time"), F.lit(1).alias("item_id"),
    )
    row = waits.wait_percentiles(waits.wait_summaries(om, od, sm)).collect()[0]
    assert (row.month, row.waits) == ("2023-01", 20_000)
    assert abs(row.median_wait / 20_000 - 0.5) < 0.02 and abs(row.p95_wait / 20_000 - 0.95) < 0.02


def test_predicted_waits_beat_the_mean_on_orders_held_out(spark, data_root):
    known_models = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/opsight/wait_time_prediction/*/model"))
    tables_dir = os.path.join(data_root, "sf0.01")
    got = order_jobs.wait_time_prediction(spark, tables_dir).toPandas()
    assert got["predicted_wait"].notna().all() and np.isfinite(got["predicted_wait"]).all()
    scored = got[got["wait_time"].between(0, 120)]
    out = scored[scored["held_out"]]
    mean = scored[~scored["held_out"]]["wait_time"].mean()
    assert abs(out["wait_time"] - out["predicted_wait"]).mean() < 0.97 * abs(out["wait_time"] - mean).mean()
    # The saved model gives the same predictions for the same orders.
    saved = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/opsight/wait_time_prediction/*/model")) - known_models
    t = Tables(spark, tables_dir)
    again = PipelineModel.load(saved.pop()).transform(waits.known_on_arrival(t.operational_metrics, t.order_details, t.staffing_metrics))
    assert again.agg(F.sum("predicted_wait")).first()[0] == pytest.approx(got["predicted_wait"].sum())


def test_held_out_waits_and_prep_times_change_no_prediction(spark):
    # Made-up timings that differ only in what a prediction may not use.
    def predictions(wait_of_held_out: int, prep: int) -> list[float]:
        om = spark.range(400).select(
            F.col("id").alias("order_id"), F.lit("Dine-in").alias("order_type"), F.lit(prep).alias("prep_time"),
            (F.col("id") % 40).cast("int").alias("wait_time"),
            F.concat(F.lit("S"), F.col("id") % 2).alias("shift_id"),
        ).withColumn("held_out", waits.held_out(1))
        om = om.withColumn("wait_time", F.when(F.col("held_out"), wait_of_held_out).otherwise(F.col("wait_time")))
        od = spark.createDataFrame([(1, 1, "1/1/23", "1:00:00 PM", 1)], OD)
        sm = spark.createDataFrame([("S1", "Night", 3, "Mixed", "Low")], SM)
        known = waits.known_on_arrival(om, od, sm)
        return [r[0] for r in waits.fit_wait_model(known.where("NOT held_out")).transform(known).orderBy("order_id").select("predicted_wait").collect()]

    assert predictions(5, 1) == pytest.approx(predictions(110, 99))


def test_forecasts_follow_trend_season_and_weekday_without_seeing_the_future(spark):
    days = np.arange(19_000, 20_000)
    season = 1 + 0.3 * np.sin(2 * np.pi * days / 365.25) + 0.4 * (days % 7 == 2) + (days - 19_000) / 1000
    counts = np.random.default_rng(0).poisson(50 * season)
    later = forecast.expected_orders(days[:900], counts[:900], days[900:928])
    assert abs(later - counts[900:928]).mean() < 0.5 * abs(counts[:900].mean() - counts[900:928]).mean()

    sm = spark.createDataFrame([("S1", "Night", 3, "Mixed", "Low"), ("S2", "Morning", 3, "Mixed", "Low")], SM)

    def run(recent: int):
        rows = [("Night", date.fromordinal(738_000 + i), recent if i >= 172 else 40 + i % 7) for i in range(200)]
        return forecast.order_forecast(spark.createDataFrame(rows, "shift_time string, order_date date, orders long"), sm).collect()

    first, second = run(60), run(600)
    past = {r.order_date: r.forecast for r in first if r.shift_time == "Night" and r.orders is not None}
    assert len(past) == 28 and len(first) == 2 * 56
    assert past == {r.order_date: r.forecast for r in second if r.shift_time == "Night" and r.orders is not None}
    assert all(r.forecast == 0 and r.orders in (0, None) for r in first if r.shift_time == "Morning")
    empty = spark.createDataFrame([], "shift_time string, order_date date, orders long")
    assert forecast.order_forecast(empty, sm).isEmpty()
