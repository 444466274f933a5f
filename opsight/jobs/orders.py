"""Jobs at order grain. Those that store tables put them in a fresh folder under the shared one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsight.plans import forecast, orders, waits
from opsight.sources.sinks import run_folder, write_table
from opsight.sources.tables import Tables


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with its revenue, timings, shift and feedback, stored and read back."""
    t = Tables(spark, tables_dir)
    facts = orders.order_facts(t.order_details, t.menu_items, t.operational_metrics, t.staffing_metrics, t.customer_feedback)
    return write_table(facts, os.path.join(run_folder(spark, "order_facts"), "order_facts"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items in common orders, with how much more often than by chance."""
    t = Tables(spark, tables_dir)
    common = orders.items_in_common_orders(t.order_details, t.menu_items)
    return orders.items_bought_together(write_table(common, os.path.join(run_folder(spark, "items_bought_together"), "common_orders")))


def orders_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per date and the most that were open at once, with the moment of that peak."""
    t = Tables(spark, tables_dir)
    return orders.orders_in_progress(t.order_details, t.operational_metrics)


def complaint_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive orders with complaints in each shift."""
    t = Tables(spark, tables_dir)
    return orders.complaint_streaks(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of waits per month and period, from stored daily summaries."""
    t = Tables(spark, tables_dir)
    daily = waits.wait_summaries(t.operational_metrics, t.order_details, t.staffing_metrics)
    return waits.wait_percentiles(write_table(daily, os.path.join(run_folder(spark, "wait_percentiles"), "daily_waits")))


def wait_time_prediction(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The wait predicted for every timing, by a model that never saw the held-out orders.

    Saves the fitted pipeline for orders still to come: load it with
    ``PipelineModel.load`` and apply it to ``waits.known_on_arrival``.
    """
    t = Tables(spark, tables_dir)
    known = waits.known_on_arrival(t.operational_metrics, t.order_details, t.staffing_metrics)
    known = known.withColumn("held_out", waits.held_out(seed))
    model = waits.fit_wait_model(known.where("NOT held_out"))
    model.write().save(os.path.join(run_folder(spark, "wait_time_prediction"), "model"))
    return model.transform(known).select("order_id", "wait_time", "predicted_wait", "held_out")


def order_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders expected per day and shift period, four weeks back and four weeks ahead.

    Stores the daily counts that the forecasts learn from.
    """
    t = Tables(spark, tables_dir)
    daily = forecast.daily_orders(t.order_details, t.operational_metrics, t.staffing_metrics)
    stored = write_table(daily, os.path.join(run_folder(spark, "order_forecast"), "daily_orders"))
    return forecast.order_forecast(stored, t.staffing_metrics)
