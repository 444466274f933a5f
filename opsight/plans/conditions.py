"""Conditional analyses: rows or groups compared with a threshold or a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.joins import real_text
from opsight.plans.links import feedback_with_shifts, lines_with_timings, sales, timings_with_shifts
from opsight.plans.sql_fragments import FEEDBACK_SHIFTS_FROM, REAL_COMPLAINT


def wait_exceeds_prep(om: DataFrame, gap: int = 10) -> DataFrame:
    """Timing rows whose wait exceeds the prep time by more than ``gap`` minutes."""
    return om.where((F.col("wait_time").cast("long") - F.col("prep_time")) > gap).select("order_id", "prep_time", "wait_time")


def items_ordered_at_peak(
    sm: DataFrame, om: DataFrame, od: DataFrame, mi: DataFrame, level: str = "Very high"
) -> DataFrame:
    """Names ordered at least once in a shift at workload ``level``."""
    peak = timings_with_shifts(om, sm.where(F.col("workload_level") == level)).select("order_id")
    lines = od.select("order_id", "item_id").join(peak, "order_id", "left_semi")
    return (
        sales(lines, mi)
        .select("item_name")
        .distinct()
        .withColumn("workload_level", F.lit(level))
    )


def items_ordered_only_at_peak(
    sm: DataFrame, om: DataFrame, od: DataFrame, mi: DataFrame, level: str = "Very high"
) -> DataFrame:
    """Names whose every shift-linked line was served at workload ``level``.

    Each order's timing rows are first reduced to one flag (all of them at
    the level), grouped by order and so partitioned as the join needs; the
    answer is the same as over every joined line, since repeats cannot change
    an "all".
    """
    per_order = (
        timings_with_shifts(om, sm)
        .groupBy("order_id")
        .agg(F.bool_and(F.col("workload_level") == level).alias("_at_level"))
    )
    names = sales(od.select("order_id", "item_id"), mi).select("order_id", "item_name")
    return (
        names.join(per_order, "order_id")
        .groupBy("item_name")
        .agg(F.bool_and("_at_level").alias("_all"))
        .where(F.col("_all"))
        .select("item_name")
    )


def slow_orders_with_complaints(om: DataFrame, cf: DataFrame) -> DataFrame:
    """Orders above the mean wait of all timings that carry a real complaint."""
    mean_wait = om.agg(F.avg("wait_time")).scalar()
    slow = om.where(F.col("wait_time") > mean_wait).select("order_id", "wait_time")
    complaints = cf.where(real_text("complaint_type")).select("order_id", "complaint_type")
    return slow.join(complaints, "order_id").select("order_id", "complaint_type", "wait_time")


def junior_shifts_rated_well(
    cf: DataFrame, om: DataFrame, sm: DataFrame, level: str = "Junior-heavy", n: int = 3
) -> DataFrame:
    """Ratings above ``n`` on orders served by shifts at experience ``level``."""
    shifts = sm.where(F.col("experience_level") == level)
    return (
        feedback_with_shifts(cf, om, shifts)
        .where(F.col("ratings") > n)
        .select("shift_time", "ratings", "experience_level")
    )


def wait_time_bands(om: DataFrame, low: int = 10, high: int = 20) -> DataFrame:
    """Low below ``low``, Medium up to ``high`` inclusive, otherwise (NULL too) High."""
    w = F.col("wait_time")
    band = F.when(w < low, "Low").when(w <= high, "Medium").otherwise("High")
    return om.select("order_id", "wait_time", band.alias("wait_time_category"))


def slow_prep_items(om: DataFrame, od: DataFrame, mi: DataFrame) -> DataFrame:
    """Names whose line-weighted mean prep time exceeds the mean of all timings."""
    mean_prep = om.agg(F.avg("prep_time")).scalar()
    return (
        lines_with_timings(om, od, mi)
        .groupBy("item_name")
        .agg(F.avg("prep_time").alias("avg_prep_time"))
        .where(F.col("avg_prep_time") > mean_prep)
    )


def mean_orders_per_shift_code(om: DataFrame):
    """Scalar: mean number of timing rows per shift_id group (NULL and unknown codes too)."""
    return om.groupBy("shift_id").agg(F.count(F.lit(1)).alias("n")).agg(F.avg("n")).scalar()


def busy_understaffed_periods(sm: DataFrame, om: DataFrame, n: int = 4) -> DataFrame:
    """Periods whose orders in shifts of fewer than ``n`` staff exceed the per-code mean."""
    baseline = mean_orders_per_shift_code(om)
    thin = sm.where(F.col("staff_count") < n)
    return (
        timings_with_shifts(om, thin)
        .groupBy("shift_time")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > baseline)
    )


def busy_understaffed_shifts(sm: DataFrame, om: DataFrame, n: int = 4) -> DataFrame:
    """Single shifts of fewer than ``n`` staff whose orders exceed the per-code mean."""
    baseline = mean_orders_per_shift_code(om)
    thin = sm.where(F.col("staff_count") < n)
    return (
        timings_with_shifts(om, thin)
        .groupBy("shift_id", "shift_time")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > baseline)
    )


def staffing_anomalies(sm: DataFrame, level: str = "Very high") -> DataFrame:
    """Shifts staffed above the mean staff count yet at workload ``level``."""
    mean_staff = sm.agg(F.avg("staff_count")).scalar()
    return sm.where((F.col("staff_count") > mean_staff) & (F.col("workload_level") == level)).select(
        "staff_count", "workload_level"
    )


def top_complaint_in_period(
    cf: DataFrame, om: DataFrame, sm: DataFrame, period: str, include_blank: bool
) -> DataFrame:
    """The most frequent complaint value on orders of ``period``; ties by value."""
    shifts = sm.where(F.col("shift_time") == period)
    rows = feedback_with_shifts(cf, om, shifts).where(F.col("complaint_type").isNotNull())
    if not include_blank:
        rows = rows.where(F.col("complaint_type") != "")
    counts = rows.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("total_complaints_category"))
    return counts.orderBy(F.desc("total_complaints_category"), F.asc("complaint_type")).limit(1)


def top_night_complaint(cf: DataFrame, om: DataFrame, sm: DataFrame, period: str = "Night") -> DataFrame:
    """Most frequent non-NULL complaint value in ``period``; '' can win."""
    return top_complaint_in_period(cf, om, sm, period, include_blank=True)


def top_night_complaint_nonblank(cf: DataFrame, om: DataFrame, sm: DataFrame, period: str = "Night") -> DataFrame:
    """Most frequent real complaint in ``period`` ('' left out)."""
    return top_complaint_in_period(cf, om, sm, period, include_blank=False)



# Reference statements (DuckDB), over the tables as views.

WAIT_EXCEEDS_PREP_SQL = """
SELECT order_id, prep_time, wait_time FROM operational_metrics WHERE wait_time - prep_time > 10
"""

_PEAK_CHAIN = """staffing_metrics sm
JOIN operational_metrics om ON sm.shift_id = om.shift_id
JOIN order_details od ON om.order_id = od.order_id
JOIN menu_items mi ON od.item_id = mi.menu_item_id"""

ITEMS_ORDERED_AT_PEAK_SQL = f"""
SELECT DISTINCT mi.item_name, sm.workload_level FROM {_PEAK_CHAIN}
WHERE sm.workload_level = 'Very high'
"""

ITEMS_ORDERED_ONLY_AT_PEAK_SQL = f"""
SELECT mi.item_name FROM {_PEAK_CHAIN}
GROUP BY mi.item_name HAVING BOOL_AND(sm.workload_level = 'Very high')
"""

SLOW_ORDERS_WITH_COMPLAINTS_SQL = """
SELECT om.order_id, cf.complaint_type, om.wait_time
FROM operational_metrics om JOIN customer_feedback cf ON om.order_id = cf.order_id
WHERE om.wait_time > (SELECT AVG(wait_time) FROM operational_metrics)
  AND cf.complaint_type IS NOT NULL AND cf.complaint_type <> ''
"""

JUNIOR_SHIFTS_RATED_WELL_SQL = f"""
SELECT sm.shift_time, cf.ratings, sm.experience_level FROM {FEEDBACK_SHIFTS_FROM}
WHERE sm.experience_level = 'Junior-heavy' AND cf.ratings > 3
"""

WAIT_TIME_BANDS_SQL = """
SELECT order_id, wait_time,
       CASE WHEN wait_time < 10 THEN 'Low' WHEN wait_time <= 20 THEN 'Medium' ELSE 'High' END
         AS wait_time_category
FROM operational_metrics
"""

SLOW_PREP_ITEMS_SQL = """
SELECT mi.item_name, AVG(om.prep_time) AS avg_prep_time
FROM operational_metrics om
JOIN order_details od ON om.order_id = od.order_id
JOIN menu_items mi ON od.item_id = mi.menu_item_id
GROUP BY mi.item_name
HAVING AVG(om.prep_time) > (SELECT AVG(prep_time) FROM operational_metrics)
"""

_MEAN_ROWS_PER_SHIFT_CODE = (
    "(SELECT AVG(n) FROM (SELECT COUNT(*) AS n FROM operational_metrics GROUP BY shift_id))"
)

BUSY_UNDERSTAFFED_PERIODS_SQL = f"""
SELECT sm.shift_time, COUNT(*) AS order_count
FROM staffing_metrics sm JOIN operational_metrics om ON sm.shift_id = om.shift_id
WHERE sm.staff_count < 4
GROUP BY sm.shift_time HAVING COUNT(*) > {_MEAN_ROWS_PER_SHIFT_CODE}
"""

BUSY_UNDERSTAFFED_SHIFTS_SQL = f"""
SELECT sm.shift_id, sm.shift_time, COUNT(*) AS order_count
FROM staffing_metrics sm JOIN operational_metrics om ON sm.shift_id = om.shift_id
WHERE sm.staff_count < 4
GROUP BY sm.shift_id, sm.shift_time HAVING COUNT(*) > {_MEAN_ROWS_PER_SHIFT_CODE}
"""

STAFFING_ANOMALIES_SQL = """
SELECT staff_count, workload_level FROM staffing_metrics
WHERE staff_count > (SELECT AVG(staff_count) FROM staffing_metrics) AND workload_level = 'Very high'
"""

TOP_NIGHT_COMPLAINT_SQL = f"""
SELECT cf.complaint_type, COUNT(*) AS total_complaints_category FROM {FEEDBACK_SHIFTS_FROM}
WHERE sm.shift_time = 'Night' AND cf.complaint_type IS NOT NULL
GROUP BY cf.complaint_type ORDER BY total_complaints_category DESC, cf.complaint_type LIMIT 1
"""

TOP_NIGHT_COMPLAINT_NONBLANK_SQL = f"""
SELECT cf.complaint_type, COUNT(*) AS total_complaints_category FROM {FEEDBACK_SHIFTS_FROM}
WHERE sm.shift_time = 'Night' AND {REAL_COMPLAINT}
GROUP BY cf.complaint_type ORDER BY total_complaints_category DESC, cf.complaint_type LIMIT 1
"""
