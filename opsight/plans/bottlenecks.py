"""Operational bottlenecks: when orders pile up and which shifts carry the most load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_clock_12h
from opsight.operators.joins import dealt, real_text
from opsight.plans.links import sales, timings_with_shifts
from opsight.plans.sql_fragments import CLOCK_12H, REAL_COMPLAINT, SALES_FROM


def hourly_order_profile(od: DataFrame, om: DataFrame) -> DataFrame:
    """Orders, lines, mean wait and mean prep time per hour of day of the order time.

    The hour comes from the lines' typed 12-hour clock text; lines whose time
    does not parse form the NULL hour. ``orders`` counts distinct orders with a
    line in the hour, ``lines`` the lines. ``avg_wait_time`` and
    ``avg_prep_time`` are the means of the non-NULL wait and prep times of those
    orders' timing rows, each order counted once per hour it has lines in (not
    once per line). Comparing the two tells kitchen delays from waiting.
    """
    hour = F.substring(parse_clock_12h("order_time"), 1, 2).cast("int")
    # All is dealt by the order alone, as the join needs it.
    pairs = dealt(od.select("order_id", hour.alias("hour")), "order_id").groupBy("order_id", "hour").agg(F.count("*").alias("_lines"))
    waits = dealt(om.select("order_id", "wait_time", "prep_time"), "order_id").groupBy("order_id").agg(
        F.sum("wait_time").alias("_s"),
        F.count("wait_time").alias("_c"),
        F.sum("prep_time").alias("_ps"),
        F.count("prep_time").alias("_pc"),
    )
    return (
        pairs.join(waits.hint("merge"), "order_id", "left")
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_lines").alias("lines"),
            F.try_divide(F.sum("_s").cast("double"), F.sum("_c")).alias("avg_wait_time"),
            F.try_divide(F.sum("_ps").cast("double"), F.sum("_pc")).alias("avg_prep_time"),
        )
        .orderBy(F.asc_nulls_first("hour"))
    )


def shift_load(om: DataFrame, sm: DataFrame) -> DataFrame:
    """Distinct orders per staff member on each shift, heaviest first, with the mean wait.

    One row per shift with timing rows; ranked by orders_per_staff (ties
    share a rank). The ranked table has one row per shift, so the window is small.
    """
    per_shift = (
        timings_with_shifts(om, sm)
        .groupBy("shift_id", "shift_time", "staff_count")
        .agg(F.count_distinct("order_id").alias("orders"), F.avg("wait_time").alias("avg_wait_time"))
        .withColumn("orders_per_staff", F.try_divide(F.col("orders").cast("double"), F.col("staff_count")))
    )
    ranked = per_shift.withColumn("load_rank", F.rank().over(Window.orderBy(F.col("orders_per_staff").desc_nulls_last())))
    return ranked.select(
        "shift_id", "shift_time", "staff_count", "orders", "orders_per_staff", "avg_wait_time", "load_rank"
    ).orderBy("load_rank", "shift_id")


def complaint_rate_by_item(cf: DataFrame, od: DataFrame, mi: DataFrame) -> DataFrame:
    """Percent of feedback rows with a real complaint, per item name, most complained first.

    Line-weighted like the other item analyses: every feedback row of an order
    counts once for each of its order's lines, under that line's item name.
    Feedback is summed per order first and each line adds its order's totals. Lines
    are summed per item id before the menu names them.
    """
    feedback = cf.select("order_id", real_text("complaint_type").alias("_is_real"))
    per_order = dealt(feedback, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_is_real").alias("_real"),
    )
    # The size of a compressed file tells little about a table of sums, so it is never broadcast.
    lines = od.select("order_id", "item_id").join(per_order.hint("merge"), "order_id")
    per_item = lines.groupBy("item_id").agg(F.sum("_rows").alias("_rows"), F.sum("_real").alias("_real"))
    return (
        sales(per_item, mi)
        .groupBy("item_name")
        .agg(F.sum("_rows").alias("feedback_rows"), F.sum("_real").alias("complaints"))
        .withColumn("complaint_percentage", F.col("complaints") * 100.0 / F.col("feedback_rows"))
        .orderBy(F.desc("complaint_percentage"), "item_name")
    )

# Reference statements (DuckDB), over the tables as views.

HOURLY_ORDER_PROFILE_SQL = f"""
WITH hours AS (SELECT order_id, CAST(left({CLOCK_12H}, 2) AS INTEGER) AS hour FROM order_details),
pairs AS (SELECT order_id, hour, COUNT(*) AS n_lines FROM hours GROUP BY order_id, hour),
waits AS (SELECT order_id, SUM(wait_time) AS s, COUNT(wait_time) AS c,
                 SUM(prep_time) AS ps, COUNT(prep_time) AS pc
          FROM operational_metrics GROUP BY order_id)
SELECT p.hour, COUNT(*) AS orders, CAST(SUM(p.n_lines) AS BIGINT) AS lines,
       CAST(SUM(w.s) AS DOUBLE) / NULLIF(SUM(w.c), 0) AS avg_wait_time,
       CAST(SUM(w.ps) AS DOUBLE) / NULLIF(SUM(w.pc), 0) AS avg_prep_time
FROM pairs p LEFT JOIN waits w ON p.order_id = w.order_id
GROUP BY p.hour ORDER BY p.hour NULLS FIRST
"""

SHIFT_LOAD_SQL = """
WITH s AS (
  SELECT sm.shift_id, sm.shift_time, sm.staff_count, COUNT(DISTINCT om.order_id) AS orders,
         AVG(om.wait_time) AS avg_wait_time
  FROM operational_metrics om JOIN staffing_metrics sm ON om.shift_id = sm.shift_id
  GROUP BY sm.shift_id, sm.shift_time, sm.staff_count)
SELECT shift_id, shift_time, staff_count, orders,
       CAST(orders AS DOUBLE) / NULLIF(staff_count, 0) AS orders_per_staff, avg_wait_time,
       CAST(RANK() OVER (ORDER BY CAST(orders AS DOUBLE) / NULLIF(staff_count, 0) DESC NULLS LAST) AS INTEGER)
         AS load_rank
FROM s ORDER BY load_rank, shift_id
"""

COMPLAINT_RATE_BY_ITEM_SQL = f"""
WITH per_order AS (
  SELECT order_id, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {REAL_COMPLAINT}) AS n_real
  FROM customer_feedback cf GROUP BY order_id),
agg AS (
  SELECT mi.item_name, CAST(SUM(p.n_rows) AS BIGINT) AS feedback_rows, CAST(SUM(p.n_real) AS BIGINT) AS complaints
  FROM {SALES_FROM} JOIN per_order p ON od.order_id = p.order_id
  GROUP BY mi.item_name)
SELECT item_name, feedback_rows, complaints, CAST(complaints AS DOUBLE) * 100 / feedback_rows AS complaint_percentage
FROM agg ORDER BY complaint_percentage DESC, item_name
"""
