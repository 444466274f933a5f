"""Revenue and line counts per order date, kept current as order lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_us_date
from opsight.plans.links import sales
from opsight.plans.sql_fragments import SALES_FROM, US_DATE
from opsight.sources.schemas import ORDER_DETAILS_RAW
from opsight.streaming.common import file_stream
from opsight.streaming.reports import run_snapshot_report


def revenue_per_date(lines: DataFrame, mi: DataFrame) -> DataFrame:
    """Lines joined to the (broadcast) menu, counted and priced per parsed order date."""
    return (
        sales(lines, mi)
        .groupBy(parse_us_date("order_date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )


def daily_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    mi: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain order-line files from ``landing_dir``; return lines and revenue per order date."""
    lines = file_stream(spark, landing_dir, ORDER_DETAILS_RAW, max_files_per_trigger)
    return run_snapshot_report(spark, revenue_per_date(lines, mi), work_dir)


# Reference statement (DuckDB): the same report as a batch query.
DAILY_REVENUE_STREAM_SQL = f"""
SELECT {US_DATE.replace("order_date", "od.order_date")} AS order_date, COUNT(*) AS lines,
       CAST(SUM(mi.price) AS DECIMAL(20,2)) AS revenue
FROM {SALES_FROM} GROUP BY 1
"""
