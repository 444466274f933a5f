"""The joins the restaurant analyses share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.joins import join_dimension, real_text, small_side

OD_COLUMNS = ["order_details_id", "order_id", "order_date", "order_time", "item_id"]
MI_COLUMNS = ["menu_item_id", "item_name", "category", "price"]


def sales(od: DataFrame, mi: DataFrame) -> DataFrame:
    """od ⋈ mi on item_id = menu_item_id: one row per line and matching menu row.

    The menu is broadcast when its size is checked to be small, so the hot item
    never concentrates in one shuffle partition.
    """
    menu = small_side(mi)
    return od.join(menu, od["item_id"] == menu["menu_item_id"], "inner")


def timings_with_shifts(om: DataFrame, sm: DataFrame) -> DataFrame:
    """om ⋈ sm on shift_id (exact); unknown and NULL shift codes drop out."""
    return join_dimension(om, sm, "shift_id", "inner")


def feedback_with_shifts(cf: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """cf ⋈ om on order_id ⋈ sm on shift_id; repeats on any side multiply.

    The shift join runs first, against the broadcast staffing table, so timing
    rows with unknown shifts are dropped before the order-level shuffle.
    """
    timed = timings_with_shifts(om, sm).drop("order_type", "prep_time")
    return timed.join(cf, "order_id", "inner")


def lines_with_timings(om: DataFrame, od: DataFrame, mi: DataFrame, how: str = "inner") -> DataFrame:
    """om ⋈ od on order_id ⋈ mi on item_id; ``how='left'`` keeps timings without lines."""
    lines = om.join(od.select("order_id", "item_id"), "order_id", how)
    menu = small_side(mi.select("menu_item_id", "item_name", "category"))
    return lines.join(menu, F.col("item_id") == menu["menu_item_id"], how)


def feedback_totals(cf: DataFrame, om: DataFrame, sm: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` of the staffing table: totals over cf ⋈ om ⋈ sm without building the join.

    Feedback is first reduced to one row per order (rows, real complaints,
    rating sum and count); each shift-linked timing row then adds its order's
    totals, which equals summing over every joined feedback row. Columns:
    keys, feedback_rows, real_complaints, rating_sum, rating_count.
    """
    per_order = cf.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(real_text("complaint_type")).alias("_real"),
        F.sum("ratings").alias("_rating_sum"),
        F.count("ratings").alias("_rating_count"),
    )
    timed = timings_with_shifts(om.select("order_id", "shift_id"), sm.select("shift_id", *[k for k in keys if k != "shift_id"]))
    return (
        timed.join(per_order, "order_id")
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("feedback_rows"),
            F.sum("_real").alias("real_complaints"),
            F.sum("_rating_sum").alias("rating_sum"),
            F.sum("_rating_count").alias("rating_count"),
        )
    )
