"""Jobs that read, type, link and write whole tables.

Each writing job puts its output in a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``) and returns the written table read back, so
later steps read what was persisted rather than recomputing it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession

from pyspark.sql import functions as F

from opsight.operators.joins import small_side
from opsight.plans import audit, layoffs, quarantine, shifts, windows
from opsight.plans.sql_fragments import CLOCK_12H, US_DATE
from opsight.sources import sinks
from opsight.sources.csv_files import read_menu_csv, read_staffing_csv
from opsight.sources.order_lines import type_order_lines_observed
from opsight.sources.sinks import run_folder, write_table
from opsight.sources.tables import Tables, read_table, table_path


# Columns of the typing summary, in order.
TYPING_COUNTS = ["lines", "null_dates", "null_times", "malformed_dates", "malformed_times"]


def table_scan(spark: SparkSession, tables_dir: str, name: str = "order_details") -> DataFrame:
    """A whole table as stored: every row and column, repeated rows included."""
    return read_table(spark, tables_dir, name)


def ingest_order_lines_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Type the raw order lines of ``tables_dir`` and write them under ``out_dir``.

    Writes ``order_details`` (typed lines) and ``typing_summary`` (one row:
    lines, dates and times that are NULL after typing, and those that were
    malformed text), counted during the write itself; returns the typed lines
    read back.
    """
    observation = Observation("typing")
    raw = read_table(spark, tables_dir, "order_details")
    typed = write_table(type_order_lines_observed(raw, observation), os.path.join(out_dir, "order_details"))
    summary = spark.createDataFrame([observation.get])
    write_table(summary.select(*[F.col(c).cast("long") for c in TYPING_COUNTS]), os.path.join(out_dir, "typing_summary"))
    return typed



def ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ingest_order_lines_to with a fresh output folder under the shared folder."""
    return ingest_order_lines_to(spark, tables_dir, run_folder(spark, "ingest_order_lines"))


def ingest_menu_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load menu CSV files (header, NULL as the word NULL) and write the typed menu table."""
    return write_table(read_menu_csv(spark, csv_path), out_path)


def ingest_staffing_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load shift CSV files (header) and write the typed staffing table."""
    return write_table(read_staffing_csv(spark, csv_path), out_path)


def add_shift_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timings with an all-NULL shift_time column."""
    return shifts.add_shift_column(read_table(spark, tables_dir, "operational_metrics"))


def backfill_shift_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timings with shift_time filled by a drawn code S001..S009."""
    return shifts.backfill_shift_codes(add_shift_column(spark, tables_dir))


def rename_shift_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled timings with shift_time renamed to shift_id."""
    return shifts.rename_shift_column(backfill_shift_codes(spark, tables_dir))


def shift_link_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload level of every backfilled timing row joined to its shift."""
    return shifts.shift_link_check(rename_shift_column(spark, tables_dir), read_table(spark, tables_dir, "staffing_metrics"))


def shift_backfill_to(spark: SparkSession, tables_dir: str, table_root: str) -> DataFrame:
    """Link every timing to a shift, persist it as a new version under ``table_root``, verify the link."""
    t = Tables(spark, tables_dir)
    version = sinks.write_table_version(shifts.link_timings_to_shifts(t.operational_metrics), table_root)
    known = small_side(t.staffing_metrics.select("shift_id").distinct().withColumn("_known", F.lit(True)))
    unlinked = version.join(known, "shift_id", "left").agg(F.count_if(F.col("_known").isNull())).first()[0]
    if unlinked:
        raise ValueError(f"{unlinked} backfilled timing rows name no shift")
    return version


def shift_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shift_backfill_to with a table root under the shared folder."""
    return shift_backfill_to(spark, tables_dir, os.path.join(run_folder(spark, "shift_backfill"), "operational_metrics"))


def write_table_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the backfilled timings as a new table version and read it back."""
    linked = shifts.link_timings_to_shifts(read_table(spark, tables_dir, "operational_metrics"))
    return sinks.write_table_version(linked, os.path.join(run_folder(spark, "write_table_version"), "operational_metrics"))


def shift_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift scorecard, written as a report table and read back."""
    t = Tables(spark, tables_dir)
    report = windows.shift_scorecard(t.staffing_metrics, t.operational_metrics, t.customer_feedback)
    return write_table(report, os.path.join(run_folder(spark, "shift_scorecard"), "shift_scorecard"))


def period_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-period operating measures, written as one table and read back."""
    t = Tables(spark, tables_dir)
    summary = windows.period_kpi_summary(t.operational_metrics, t.staffing_metrics, t.customer_feedback)
    return write_table(summary, os.path.join(run_folder(spark, "period_kpi_summary"), "period_kpi_summary"))


def layoff_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layoff summary by six dimensions, written as one table and read back."""
    summary = layoffs.layoff_breakdowns(read_table(spark, tables_dir, "layoffs"))
    return write_table(summary, os.path.join(run_folder(spark, "layoff_breakdowns"), "layoff_breakdowns"))


def restaurant_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten data-quality counts, written as an audit table and read back."""
    t = Tables(spark, tables_dir)
    report = audit.restaurant_quality_audit(
        t.menu_items, t.order_details, t.operational_metrics, t.customer_feedback, t.staffing_metrics
    )
    return write_table(report, os.path.join(run_folder(spark, "restaurant_quality_audit"), "audit"))


def quarantine_invalid_rows_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Split the four raw tables into ``out_dir``/fit and ``out_dir``/set_aside; count what was set aside.

    Both hold one table per name. Together they are the input, each row once.
    """
    t = Tables(spark, tables_dir)
    judged = quarantine.judged_tables(
        t.menu_items, t.order_details, t.operational_metrics, t.customer_feedback, t.staffing_metrics
    )
    set_aside = {}
    for name, rows in judged.items():
        write_table(quarantine.fit_rows(rows), table_path(os.path.join(out_dir, "fit"), name))
        set_aside[name] = write_table(quarantine.rows_set_aside(rows), table_path(os.path.join(out_dir, "set_aside"), name))
    return quarantine.quarantine_summary(set_aside)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """quarantine_invalid_rows_to with a fresh output folder under the shared folder."""
    return quarantine_invalid_rows_to(spark, tables_dir, run_folder(spark, "quarantine_invalid_rows"))


# Reference statements (DuckDB), over the tables as views.

TABLE_SCAN_SQL = "SELECT * FROM order_details"

INGEST_ORDER_LINES_SQL = f"""
SELECT order_details_id, order_id, {US_DATE} AS order_date, {CLOCK_12H} AS order_time, item_id
FROM order_details
"""

# A CSV round trip returns the table unchanged.
INGEST_MENU_CSV_SQL = "SELECT * FROM menu_items"

INGEST_STAFFING_CSV_SQL = "SELECT * FROM staffing_metrics"
