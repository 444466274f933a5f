"""Business KPIs: revenue, best sellers, order value, times and ratings per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.ranking import keep_max, top_k
from opsight.plans.links import feedback_totals, sales, timings_with_shifts
from opsight.plans.sql_fragments import FEEDBACK_SHIFTS_FROM, REAL_COMPLAINT, SALES_FROM


def revenue_by_category(od: DataFrame, mi: DataFrame) -> DataFrame:
    """Sum of line prices per category (exact decimal); NULL category is one group."""
    return sales(od, mi).groupBy("category").agg(F.sum("price").alias("total_revenue"))


def item_sales(od: DataFrame, mi: DataFrame) -> DataFrame:
    """Lines sold per item name (names, not ids: two ids with one name merge)."""
    return sales(od, mi).groupBy("item_name").agg(F.count(F.lit(1)).alias("sales"))


def best_selling_items(od: DataFrame, mi: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with the most lines; ties broken by name."""
    return top_k(item_sales(od, mi), [F.desc("sales"), F.asc("item_name")], k)


def least_selling_items(od: DataFrame, mi: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sold names with the fewest lines; ties broken by name."""
    return top_k(item_sales(od, mi), [F.asc("sales"), F.asc("item_name")], k)


def average_order_value(od: DataFrame, mi: DataFrame) -> DataFrame:
    """Revenue divided by the distinct orders with a matched line; NULL when none."""
    return sales(od, mi).agg(
        F.try_divide(F.sum("price").cast("double"), F.count_distinct("order_id")).alias("avg_order_value")
    )


def prep_time_by_order_type(om: DataFrame) -> DataFrame:
    """Mean prep time per exact order_type value."""
    return om.groupBy("order_type").agg(F.avg("prep_time").alias("avg_prep_time")).select(
        "avg_prep_time", "order_type"
    )


def wait_time_by_period(om: DataFrame, sm: DataFrame) -> DataFrame:
    """Mean wait per shift period."""
    return (
        timings_with_shifts(om, sm)
        .groupBy("shift_time")
        .agg(F.avg("wait_time").alias("avg_wait_time"))
        .select("avg_wait_time", "shift_time")
    )


def complaint_rate_by_period(cf: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """Percent of feedback rows with a real complaint, per period."""
    return feedback_totals(cf, om, sm, ["shift_time"]).select(
        (F.col("real_complaints") * 100.0 / F.col("feedback_rows")).alias("complaint_percentage"), "shift_time"
    )


def rating_by_experience(cf: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """Mean rating per experience level, best first."""
    return (
        feedback_totals(cf, om, sm, ["experience_level"])
        .select(mean_of_totals().alias("avg_ratings"), "experience_level")
        .orderBy(F.desc("avg_ratings"))
    )


def mean_of_totals():
    """Mean rating from the rating_sum and rating_count of ``feedback_totals``."""
    return F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count"))


def feedback_orders_by_period(cf: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """Feedback rows joined to a shift, per period: how the orders-handled figure counts orders."""
    return feedback_totals(cf, om, sm, ["shift_time"]).select("shift_time", F.col("feedback_rows").alias("order_count"))


def volume_weighted_category_revenue(od: DataFrame, mi: DataFrame) -> DataFrame:
    """Line count times summed price per category, highest first."""
    return (
        sales(od, mi)
        .groupBy("category")
        .agg((F.count("order_id") * F.sum("price")).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def orders_by_period(om: DataFrame, sm: DataFrame) -> DataFrame:
    """Distinct orders per period, with or without feedback."""
    return timings_with_shifts(om, sm).groupBy("shift_time").agg(F.count_distinct("order_id").alias("order_count"))


def approx_distinct_orders_by_period(om: DataFrame, sm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per period (relative std. error ``rsd``).

    One fixed-size sketch per period and task instead of a shuffle of every
    distinct order id.
    """
    return timings_with_shifts(om, sm).groupBy("shift_time").agg(
        F.approx_count_distinct("order_id", rsd).cast("long").alias("order_count_estimate")
    )


def top_revenue_category(od: DataFrame, mi: DataFrame) -> DataFrame:
    """The categories whose revenue equals the highest non-NULL revenue."""
    return keep_max(revenue_by_category(od, mi), "total_revenue")


# Reference statements (DuckDB), over the tables as views.

REVENUE_BY_CATEGORY_SQL = f"""
SELECT mi.category, CAST(SUM(mi.price) AS DECIMAL(20,2)) AS total_revenue
FROM {SALES_FROM} GROUP BY mi.category
"""

BEST_SELLING_ITEMS_SQL = f"""
SELECT mi.item_name, COUNT(*) AS sales FROM {SALES_FROM}
GROUP BY mi.item_name ORDER BY sales DESC, item_name LIMIT 5
"""

LEAST_SELLING_ITEMS_SQL = f"""
SELECT mi.item_name, COUNT(*) AS sales FROM {SALES_FROM}
GROUP BY mi.item_name ORDER BY sales ASC, item_name LIMIT 5
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT CAST(SUM(mi.price) AS DOUBLE) / NULLIF(COUNT(DISTINCT od.order_id), 0) AS avg_order_value
FROM {SALES_FROM}
"""

PREP_TIME_BY_ORDER_TYPE_SQL = """
SELECT AVG(prep_time) AS avg_prep_time, order_type FROM operational_metrics GROUP BY order_type
"""

WAIT_TIME_BY_PERIOD_SQL = """
SELECT AVG(om.wait_time) AS avg_wait_time, sm.shift_time
FROM operational_metrics om JOIN staffing_metrics sm ON om.shift_id = sm.shift_id
GROUP BY sm.shift_time
"""

COMPLAINT_RATE_BY_PERIOD_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE {REAL_COMPLAINT}) AS DOUBLE) * 100 / COUNT(*) AS complaint_percentage,
       sm.shift_time
FROM {FEEDBACK_SHIFTS_FROM} GROUP BY sm.shift_time
"""

RATING_BY_EXPERIENCE_SQL = f"""
SELECT AVG(cf.ratings) AS avg_ratings, sm.experience_level
FROM {FEEDBACK_SHIFTS_FROM} GROUP BY sm.experience_level ORDER BY avg_ratings DESC
"""

FEEDBACK_ORDERS_BY_PERIOD_SQL = f"""
SELECT sm.shift_time, COUNT(*) AS order_count FROM {FEEDBACK_SHIFTS_FROM} GROUP BY sm.shift_time
"""

VOLUME_WEIGHTED_CATEGORY_REVENUE_SQL = f"""
SELECT mi.category, CAST(COUNT(od.order_id) * SUM(mi.price) AS DECIMAL(38,2)) AS total_revenue
FROM {SALES_FROM} GROUP BY mi.category ORDER BY total_revenue DESC
"""

ORDERS_BY_PERIOD_SQL = """
SELECT sm.shift_time, COUNT(DISTINCT om.order_id) AS order_count
FROM operational_metrics om JOIN staffing_metrics sm ON om.shift_id = sm.shift_id
GROUP BY sm.shift_time
"""

TOP_REVENUE_CATEGORY_SQL = f"""
WITH r AS ({REVENUE_BY_CATEGORY_SQL})
SELECT * FROM r WHERE total_revenue = (SELECT MAX(total_revenue) FROM r)
"""
