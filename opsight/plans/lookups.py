"""Relational lookups: lines with items, timings with ratings, unmatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.plans.sql_fragments import FEEDBACK_SHIFTS_FROM, REAL_COMPLAINT, SALES_FROM
from opsight.plans.links import (
    MI_COLUMNS,
    OD_COLUMNS,
    feedback_totals,
    lines_with_timings,
    sales,
    timings_with_shifts,
)


def order_lines_with_items(od: DataFrame, mi: DataFrame) -> DataFrame:
    """Each line beside its menu row; lines with NULL or unknown item ids drop out."""
    return sales(od, mi).select(*OD_COLUMNS, *MI_COLUMNS)


def ratings_with_wait_times(om: DataFrame, cf: DataFrame) -> DataFrame:
    """Wait time beside each rating of the same order: order_id, wait_time, ratings."""
    return om.select("order_id", "wait_time").join(cf.select("order_id", "ratings"), "order_id")


def staffing_vs_delay(om: DataFrame, sm: DataFrame) -> DataFrame:
    """Volume and mean prep and wait time per staff_count."""
    return timings_with_shifts(om, sm).groupBy("staff_count").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("prep_time").alias("avg_prep_time"),
        F.avg("wait_time").alias("avg_wait_time"),
    )


def never_ordered_items(mi: DataFrame, od: DataFrame) -> DataFrame:
    """Menu rows whose id is on no order line.

    The lines are first reduced to their distinct item ids (map-side), so the
    hot item costs one row per task rather than a skewed shuffle partition.
    """
    sold = od.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("_sold")).distinct()
    return mi.join(sold, mi["menu_item_id"] == sold["_sold"], "left_anti").select(*MI_COLUMNS)


def lines_without_feedback(od: DataFrame, cf: DataFrame) -> DataFrame:
    """Lines whose order has no feedback row; NULL order ids are kept."""
    rated = cf.select(F.col("order_id").alias("_rated"))
    return od.join(rated, od["order_id"] == rated["_rated"], "left_anti").select(*OD_COLUMNS)


def peak_shifts_with_high_staff(sm: DataFrame, level: str = "Very high", n: int = 4) -> DataFrame:
    """Shifts at workload ``level`` staffed by more than ``n``."""
    return sm.where((F.col("workload_level") == level) & (F.col("staff_count") > n))


def item_timings(om: DataFrame, od: DataFrame, mi: DataFrame) -> DataFrame:
    """Prep and wait time per line with its item; timings without lines keep a NULL item."""
    joined = lines_with_timings(om, od, mi, how="left")
    return joined.select("item_name", "category", "prep_time", "wait_time")


def orders_in_understaffed_shifts(om: DataFrame, sm: DataFrame, n: int = 4) -> DataFrame:
    """Timing rows served by shifts with fewer than ``n`` staff."""
    thin = sm.where(F.col("staff_count") < n)
    return timings_with_shifts(om, thin).select("order_id", "shift_id", "shift_time", "staff_count")


def slow_order_wait_by_category(om: DataFrame, od: DataFrame, mi: DataFrame) -> DataFrame:
    """Mean wait per category over only the orders that waited longer than the overall mean.

    Line-weighted: an order counts once per line. Orders without lines, and
    lines without a menu item, fall into the NULL category.
    """
    mean_wait = om.agg(F.avg("wait_time")).scalar()
    slow = om.where(F.col("wait_time") > mean_wait)
    joined = lines_with_timings(slow, od, mi, how="left")
    return joined.groupBy("category").agg(F.avg("wait_time").alias("avg_wait_time"))


def shifts_with_most_complaints(cf: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """Shifts ranked by real complaints on their orders; ties share a rank."""
    per_shift = feedback_totals(cf, om, sm, ["shift_id", "shift_time"]).select(
        "shift_id", "shift_time", F.col("real_complaints").alias("complaints")
    )
    # One row per shift: a small result, so a global window is cheap.
    return per_shift.withColumn("ranking", F.rank().over(Window.orderBy(F.desc("complaints"))))



# Reference statements (DuckDB), over the tables as views.

ORDER_LINES_WITH_ITEMS_SQL = f"SELECT od.*, mi.* FROM {SALES_FROM}"

RATINGS_WITH_WAIT_TIMES_SQL = """
SELECT om.order_id, om.wait_time, cf.ratings
FROM operational_metrics om JOIN customer_feedback cf ON om.order_id = cf.order_id
"""

STAFFING_VS_DELAY_SQL = """
SELECT sm.staff_count, COUNT(*) AS order_count,
       AVG(om.prep_time) AS avg_prep_time, AVG(om.wait_time) AS avg_wait_time
FROM operational_metrics om JOIN staffing_metrics sm ON om.shift_id = sm.shift_id
GROUP BY sm.staff_count
"""

NEVER_ORDERED_ITEMS_SQL = """
SELECT mi.* FROM menu_items mi
WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.item_id = mi.menu_item_id)
"""

LINES_WITHOUT_FEEDBACK_SQL = """
SELECT od.* FROM order_details od
WHERE NOT EXISTS (SELECT 1 FROM customer_feedback cf WHERE cf.order_id = od.order_id)
"""

PEAK_SHIFTS_WITH_HIGH_STAFF_SQL = """
SELECT * FROM staffing_metrics WHERE workload_level = 'Very high' AND staff_count > 4
"""

ITEM_TIMINGS_SQL = """
SELECT mi.item_name, mi.category, om.prep_time, om.wait_time
FROM operational_metrics om
LEFT JOIN order_details od ON om.order_id = od.order_id
LEFT JOIN menu_items mi ON od.item_id = mi.menu_item_id
"""

ORDERS_IN_UNDERSTAFFED_SHIFTS_SQL = """
SELECT om.order_id, om.shift_id, sm.shift_time, sm.staff_count
FROM operational_metrics om JOIN staffing_metrics sm ON om.shift_id = sm.shift_id
WHERE sm.staff_count < 4
"""

SLOW_ORDER_WAIT_BY_CATEGORY_SQL = """
SELECT mi.category, AVG(om.wait_time) AS avg_wait_time
FROM operational_metrics om
LEFT JOIN order_details od ON om.order_id = od.order_id
LEFT JOIN menu_items mi ON od.item_id = mi.menu_item_id
WHERE om.wait_time > (SELECT AVG(wait_time) FROM operational_metrics)
GROUP BY mi.category
"""

SHIFTS_WITH_MOST_COMPLAINTS_SQL = f"""
WITH s AS (
  SELECT sm.shift_id, sm.shift_time, COUNT(*) FILTER (WHERE {REAL_COMPLAINT}) AS complaints
  FROM {FEEDBACK_SHIFTS_FROM}
  GROUP BY sm.shift_id, sm.shift_time)
SELECT shift_id, shift_time, complaints,
       CAST(RANK() OVER (ORDER BY complaints DESC) AS INTEGER) AS ranking
FROM s
"""
