"""Data-quality checks over the restaurant tables.

Each check returns the offending rows (or a single count) so it can be
inspected, counted by the audit job, or written out for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators import checks
from opsight.operators.joins import count_rows, not_in, small_side
from opsight.plans.links import OD_COLUMNS


def duplicate_feedback_orders(cf: DataFrame) -> DataFrame:
    """Orders with two or more feedback rows: order_id, duplicate_count."""
    return checks.keys_repeated(cf, "order_id", "duplicate_count")


def order_line_count(od: DataFrame) -> DataFrame:
    """One row: total_rows, every order line counted (0 when empty)."""
    return count_rows(od, "total_rows")


def lines_without_metrics_not_in(od: DataFrame, om: DataFrame) -> DataFrame:
    """Lines whose order_id is ``NOT IN`` the timing table, with SQL NULL semantics."""
    return not_in(od, om, "order_id").select(*OD_COLUMNS)


def lines_without_metrics(od: DataFrame, om: DataFrame) -> DataFrame:
    """Lines whose order has no timing row; lines with a NULL order_id are kept."""
    timed = om.select(F.col("order_id").alias("_timed"))
    return od.join(timed, od["order_id"] == timed["_timed"], "left_anti").select(*OD_COLUMNS)


def invalid_prices(mi: DataFrame) -> DataFrame:
    """Menu rows whose price is NULL, zero or negative."""
    return mi.where(F.col("price").isNull() | (F.col("price") <= 0))


def ratings_out_of_range(cf: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Feedback rows with a rating outside [low, high]; NULL ratings are not flagged."""
    return checks.outside_range(cf, "ratings", low, high)


def negative_durations(om: DataFrame) -> DataFrame:
    """Timing rows with a negative prep or wait time."""
    return om.where((F.col("prep_time") < 0) | (F.col("wait_time") < 0))


def conflicting_item_prices(mi: DataFrame) -> DataFrame:
    """Item names on several rows with more than one distinct non-NULL price."""
    return checks.conflicting_values(mi, "item_name", "price", "total_rec", "count_of_df_price")


def orders_with_many_complaints(cf: DataFrame, n: int = 3) -> DataFrame:
    """Orders with more than ``n`` non-NULL complaint values ('' counts): order_id, complaints."""
    return checks.keys_with_many_values(cf, "order_id", "complaint_type", "complaints", n)


def null_complaints_filtered(cf: DataFrame) -> DataFrame:
    """One row: feedback rows with a NULL complaint_type (0 on an empty table)."""
    return count_rows(cf.where(F.col("complaint_type").isNull()), "null_complaint_count")


def null_complaints_conditional(cf: DataFrame) -> DataFrame:
    """The same count as a conditional sum, which is NULL on an empty table."""
    flag = F.when(F.col("complaint_type").isNull(), 1).otherwise(0)
    return cf.agg(F.sum(flag).cast("long").alias("null_complaint_count"))


def wait_time_outliers(om: DataFrame, k: float = 1.0) -> DataFrame:
    """Timing rows whose wait exceeds mean + k population standard deviations."""
    limit = om.agg(F.avg("wait_time") + F.lit(k) * F.stddev_pop("wait_time")).scalar()
    return om.where(F.col("wait_time") > limit)


def unknown_shift_ids(om: DataFrame, sm: DataFrame) -> DataFrame:
    """Shift codes on timing rows that no shift has (NULL included), with row counts."""
    known = small_side(sm.select(F.col("shift_id").alias("_known")))
    unknown = om.join(known, om["shift_id"] == known["_known"], "left_anti")
    return unknown.groupBy("shift_id").agg(F.count(F.lit(1)).alias("order_count"))


# Reference statements (DuckDB), one per check, over the tables as views.

DUPLICATE_FEEDBACK_ORDERS_SQL = """
SELECT order_id, COUNT(*) AS duplicate_count
FROM customer_feedback GROUP BY order_id HAVING COUNT(*) > 1
"""

ORDER_LINE_COUNT_SQL = "SELECT COUNT(*) AS total_rows FROM order_details"

LINES_WITHOUT_METRICS_NOT_IN_SQL = """
SELECT * FROM order_details
WHERE order_id NOT IN (SELECT order_id FROM operational_metrics)
"""

LINES_WITHOUT_METRICS_SQL = """
SELECT od.* FROM order_details od
WHERE NOT EXISTS (SELECT 1 FROM operational_metrics om WHERE om.order_id = od.order_id)
"""

INVALID_PRICES_SQL = "SELECT * FROM menu_items WHERE price IS NULL OR price <= 0"

RATINGS_OUT_OF_RANGE_SQL = "SELECT * FROM customer_feedback WHERE ratings NOT BETWEEN 1 AND 5"

NEGATIVE_DURATIONS_SQL = "SELECT * FROM operational_metrics WHERE prep_time < 0 OR wait_time < 0"

CONFLICTING_ITEM_PRICES_SQL = """
SELECT item_name, COUNT(*) AS total_rec, COUNT(DISTINCT price) AS count_of_df_price
FROM menu_items GROUP BY item_name
HAVING COUNT(*) > 1 AND COUNT(DISTINCT price) > 1
"""

ORDERS_WITH_MANY_COMPLAINTS_SQL = """
SELECT order_id, COUNT(complaint_type) AS complaints
FROM customer_feedback GROUP BY order_id HAVING COUNT(complaint_type) > 3
"""

NULL_COMPLAINTS_FILTERED_SQL = """
SELECT COUNT(*) AS null_complaint_count FROM customer_feedback WHERE complaint_type IS NULL
"""

NULL_COMPLAINTS_CONDITIONAL_SQL = """
SELECT CAST(SUM(CASE WHEN complaint_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_complaint_count
FROM customer_feedback
"""

WAIT_TIME_OUTLIERS_SQL = """
SELECT * FROM operational_metrics
WHERE wait_time > (SELECT AVG(wait_time) + 1 * STDDEV_POP(wait_time) FROM operational_metrics)
"""

UNKNOWN_SHIFT_IDS_SQL = """
SELECT om.shift_id, COUNT(*) AS order_count
FROM operational_metrics om
WHERE NOT EXISTS (SELECT 1 FROM staffing_metrics sm WHERE sm.shift_id = om.shift_id)
GROUP BY om.shift_id
"""
