"""Splitting raw tables into rows fit for analysis and rows set aside with their reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_clock_12h, parse_us_date
from opsight.operators.joins import join_dimension
from opsight.plans.sql_fragments import CLOCK_12H, US_DATE

REASONS = "reasons"
ROW_IDS = {
    "menu_items": "menu_item_id",
    "order_details": "order_details_id",
    "operational_metrics": "order_id",
    "customer_feedback": "order_id",
}


def with_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons``, the names of all rules that a row breaks; a NULL verdict breaks none."""
    broken = [F.when(rule, F.lit(name)) for name, rule in rules.items()]
    return df.withColumn(REASONS, F.array_compact(F.array(*broken)))


def _referring(df: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_known``, true where ``column`` is a ``key`` of ``known`` and NULL elsewhere."""
    keys = known.select(F.col(key).alias(column)).distinct().withColumn("_known", F.lit(True))
    return join_dimension(df, keys, column, "left").select(*df.columns, "_known")


def judged_tables(mi: DataFrame, od: DataFrame, om: DataFrame, cf: DataFrame, sm: DataFrame) -> dict[str, DataFrame]:
    """The four tables by name, each row with the ``reasons`` to set it aside, none if it is fit.

    Reasons: 'price' (missing, zero or negative), 'date' and 'time' (missing or malformed), 'item'
    (missing or not on the menu), 'duration' (negative), 'shift' (missing or unknown) and
    'rating' (outside 1 to 5; a missing one is fit).
    """
    lines = _referring(od, "item_id", mi, "menu_item_id")
    timings = _referring(om, "shift_id", sm, "shift_id")
    return {
        "menu_items": with_reasons(mi, {"price": F.col("price").isNull() | (F.col("price") <= 0)}),
        "order_details": with_reasons(
            lines,
            {
                "date": parse_us_date("order_date").isNull(),
                "time": parse_clock_12h("order_time").isNull(),
                "item": F.col("_known").isNull(),
            },
        ).drop("_known"),
        "operational_metrics": with_reasons(
            timings, {"duration": (F.col("prep_time") < 0) | (F.col("wait_time") < 0), "shift": F.col("_known").isNull()}
        ).drop("_known"),
        "customer_feedback": with_reasons(cf, {"rating": ~F.col("ratings").between(1, 5)}),
    }


def fit_rows(judged: DataFrame) -> DataFrame:
    """Rows without a reason against them, as they came."""
    return judged.where(F.size(REASONS) == 0).drop(REASONS)


def rows_set_aside(judged: DataFrame) -> DataFrame:
    """Rows with at least one reason, once each, with all their columns and reasons."""
    return judged.where(F.size(REASONS) > 0)


def quarantine_summary(set_aside: Mapping[str, DataFrame]) -> DataFrame:
    """Rows set aside per table, row id and reason: table_name, row_id, reason, row_count."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.col(ROW_IDS[name]).alias("row_id"), F.explode(REASONS).alias("reason"))
        for name, df in set_aside.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows.groupBy("table_name", "row_id", "reason").agg(F.count(F.lit(1)).alias("row_count"))


# Reference statement (DuckDB), over the tables as views.
QUARANTINE_INVALID_ROWS_SQL = f"""
WITH reasons AS (
  SELECT 'menu_items' AS table_name, menu_item_id AS row_id, 'price' AS reason FROM menu_items WHERE price IS NULL OR price <= 0
  UNION ALL SELECT 'order_details', order_details_id, 'date' FROM order_details WHERE {US_DATE} IS NULL
  UNION ALL SELECT 'order_details', order_details_id, 'time' FROM order_details WHERE {CLOCK_12H} IS NULL
  UNION ALL SELECT 'order_details', order_details_id, 'item' FROM order_details
    WHERE NOT EXISTS (SELECT 1 FROM menu_items WHERE menu_item_id = item_id)
  UNION ALL SELECT 'operational_metrics', order_id, 'duration' FROM operational_metrics WHERE prep_time < 0 OR wait_time < 0
  UNION ALL SELECT 'operational_metrics', order_id, 'shift' FROM operational_metrics om
    WHERE NOT EXISTS (SELECT 1 FROM staffing_metrics sm WHERE sm.shift_id = om.shift_id)
  UNION ALL SELECT 'customer_feedback', order_id, 'rating' FROM customer_feedback WHERE ratings NOT BETWEEN 1 AND 5)
SELECT table_name, row_id, reason, COUNT(*) AS row_count FROM reasons GROUP BY ALL
"""
