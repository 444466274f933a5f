"""Table-wide audits: the dictionary's key rules and the restaurant quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators import checks
from opsight.operators.joins import small_side
from opsight.plans import validation as v


def _labelled(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], F.col("violations").cast("long"))


def dictionary_conformance(mi: DataFrame, od: DataFrame) -> DataFrame:
    """Breaches of the key rules: unique menu and line ids, and line items that exist on the menu."""
    parts = [
        _labelled(
            checks.uniqueness_violations(mi, "menu_item_id"),
            table_name="menu_items", field="menu_item_id", rule="unique",
        ),
        _labelled(
            checks.uniqueness_violations(od, "order_details_id"),
            table_name="order_details", field="order_details_id", rule="unique",
        ),
        _labelled(
            checks.orphan_references(od, "item_id", mi, "menu_item_id"),
            table_name="order_details", field="item_id", rule="references menu_items.menu_item_id",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def _as_rows(df: DataFrame, counts: dict[str, str]) -> DataFrame:
    """Turn a one-row table of counts into (check_name, violations) rows."""
    pairs = F.array(
        *[
            F.struct(F.lit(check).alias("check_name"), F.coalesce(F.col(col), F.lit(0)).cast("long").alias("violations"))
            for check, col in counts.items()
        ]
    )
    return df.select(F.inline(pairs))


def restaurant_quality_audit(
    mi: DataFrame, od: DataFrame, om: DataFrame, cf: DataFrame, sm: DataFrame
) -> DataFrame:
    """One row per data-quality check with the number of rows it flags.

    The checks share passes instead of scanning a table once per check:
    feedback is grouped by order once for four checks, timings are scanned
    once (plus one pass for the mean and deviation of waits) for three, the
    menu is grouped once for two, and lines meet timings in one anti join.
    The counts equal the row counts of the detailed checks in ``validation``.
    """
    low, high = 1, 5  # valid rating range, as in validation.ratings_out_of_range
    many = 3  # complaint values per order, as in validation.orders_with_many_complaints
    rating = F.col("ratings")
    feedback = (
        cf.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("complaint_type").alias("complaints"),
            F.count_if((rating < low) | (rating > high)).alias("bad_ratings"),
            F.count_if(F.col("complaint_type").isNull()).alias("null_complaints"),
        )
        .agg(
            F.count_if(F.col("rows") > 1).alias("duplicate_orders"),
            F.count_if(F.col("complaints") > many).alias("many_complaints"),
            F.sum("bad_ratings").alias("bad_ratings"),
            F.sum("null_complaints").alias("null_complaints"),
        )
    )

    limit = om.agg(F.avg("wait_time") + F.stddev_pop("wait_time")).scalar()
    known = small_side(sm.select(F.col("shift_id").alias("_known")).distinct())
    timings = om.join(known, om["shift_id"] == known["_known"], "left").agg(
        F.count_if((F.col("prep_time") < 0) | (F.col("wait_time") < 0)).alias("negative"),
        F.count_if(F.col("wait_time") > limit).alias("outliers"),
        F.count_if(F.col("_known").isNull()).alias("unknown_shifts"),
    )

    price = F.col("price")
    menu = (
        mi.groupBy("item_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("price").alias("prices"),
            F.count_if(price.isNull() | (price <= 0)).alias("invalid"),
        )
        .agg(
            F.count_if((F.col("rows") > 1) & (F.col("prices") > 1)).alias("conflicting"),
            F.sum("invalid").alias("invalid"),
        )
    )

    lines = v.lines_without_metrics(od, om).agg(F.count(F.lit(1)).alias("unmatched"))

    parts = [
        _as_rows(feedback, {
            "duplicate_feedback_orders": "duplicate_orders",
            "ratings_out_of_range": "bad_ratings",
            "orders_with_many_complaints": "many_complaints",
            "null_complaints_filtered": "null_complaints",
        }),
        _as_rows(lines, {"lines_without_metrics": "unmatched"}),
        _as_rows(menu, {"invalid_prices": "invalid", "conflicting_item_prices": "conflicting"}),
        _as_rows(timings, {
            "negative_durations": "negative",
            "wait_time_outliers": "outliers",
            "unknown_shift_ids": "unknown_shifts",
        }),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference statements (DuckDB), over the tables as views.

DICTIONARY_CONFORMANCE_SQL = """
SELECT 'menu_items' AS table_name, 'menu_item_id' AS field, 'unique' AS rule,
       COUNT(menu_item_id) - COUNT(DISTINCT menu_item_id) AS violations FROM menu_items
UNION ALL
SELECT 'order_details', 'order_details_id', 'unique',
       COUNT(order_details_id) - COUNT(DISTINCT order_details_id) FROM order_details
UNION ALL
SELECT 'order_details', 'item_id', 'references menu_items.menu_item_id', COUNT(*)
FROM order_details od
WHERE od.item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM menu_items mi WHERE mi.menu_item_id = od.item_id)
"""

RESTAURANT_QUALITY_AUDIT_SQL = """
SELECT 'duplicate_feedback_orders' AS check_name, COUNT(*) AS violations
  FROM (SELECT order_id FROM customer_feedback GROUP BY order_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'lines_without_metrics', COUNT(*) FROM order_details od
  WHERE NOT EXISTS (SELECT 1 FROM operational_metrics om WHERE om.order_id = od.order_id)
UNION ALL SELECT 'invalid_prices', COUNT(*) FROM menu_items WHERE price IS NULL OR price <= 0
UNION ALL SELECT 'ratings_out_of_range', COUNT(*) FROM customer_feedback WHERE ratings NOT BETWEEN 1 AND 5
UNION ALL SELECT 'negative_durations', COUNT(*) FROM operational_metrics WHERE prep_time < 0 OR wait_time < 0
UNION ALL SELECT 'conflicting_item_prices', COUNT(*)
  FROM (SELECT item_name FROM menu_items GROUP BY item_name
        HAVING COUNT(*) > 1 AND COUNT(DISTINCT price) > 1)
UNION ALL SELECT 'orders_with_many_complaints', COUNT(*)
  FROM (SELECT order_id FROM customer_feedback GROUP BY order_id HAVING COUNT(complaint_type) > 3)
UNION ALL SELECT 'null_complaints_filtered', COUNT(*) FROM customer_feedback WHERE complaint_type IS NULL
UNION ALL SELECT 'wait_time_outliers', COUNT(*) FROM operational_metrics
  WHERE wait_time > (SELECT AVG(wait_time) + STDDEV_POP(wait_time) FROM operational_metrics)
UNION ALL SELECT 'unknown_shift_ids', COUNT(*) FROM operational_metrics om
  WHERE NOT EXISTS (SELECT 1 FROM staffing_metrics sm WHERE sm.shift_id = om.shift_id)
"""
