"""Restaurant analyses bound to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsight.plans import audit
from opsight.plans import bottlenecks
from opsight.plans import conditions
from opsight.plans import kpis
from opsight.plans import lookups
from opsight.plans import validation
from opsight.plans import windows
from opsight.sources.sinks import run_folder, write_table
from opsight.sources.tables import Tables


def duplicate_feedback_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with two or more feedback rows: order_id, duplicate_count."""
    t = Tables(spark, tables_dir)
    return validation.duplicate_feedback_orders(t.customer_feedback)


def order_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total_rows, every order line counted (0 when empty)."""
    t = Tables(spark, tables_dir)
    return validation.order_line_count(t.order_details)


def lines_without_metrics_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order_id is ``NOT IN`` the timing table, with SQL NULL semantics."""
    t = Tables(spark, tables_dir)
    return validation.lines_without_metrics_not_in(t.order_details, t.operational_metrics)


def lines_without_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order has no timing row; lines with a NULL order_id are kept."""
    t = Tables(spark, tables_dir)
    return validation.lines_without_metrics(t.order_details, t.operational_metrics)


def invalid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu rows whose price is NULL, zero or negative."""
    t = Tables(spark, tables_dir)
    return validation.invalid_prices(t.menu_items)


def ratings_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback rows with a rating outside [low, high]; NULL ratings are not flagged."""
    t = Tables(spark, tables_dir)
    return validation.ratings_out_of_range(t.customer_feedback)


def negative_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing rows with a negative prep or wait time."""
    t = Tables(spark, tables_dir)
    return validation.negative_durations(t.operational_metrics)


def conflicting_item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names on several rows with more than one distinct non-NULL price."""
    t = Tables(spark, tables_dir)
    return validation.conflicting_item_prices(t.menu_items)


def orders_with_many_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with more than ``n`` non-NULL complaint values ('' counts): order_id, complaints."""
    t = Tables(spark, tables_dir)
    return validation.orders_with_many_complaints(t.customer_feedback)


def null_complaints_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: feedback rows with a NULL complaint_type (0 on an empty table)."""
    t = Tables(spark, tables_dir)
    return validation.null_complaints_filtered(t.customer_feedback)


def null_complaints_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same count as a conditional sum, which is NULL on an empty table."""
    t = Tables(spark, tables_dir)
    return validation.null_complaints_conditional(t.customer_feedback)


def wait_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing rows whose wait exceeds mean + k population standard deviations."""
    t = Tables(spark, tables_dir)
    return validation.wait_time_outliers(t.operational_metrics)


def unknown_shift_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift codes on timing rows that no shift has (NULL included), with row counts."""
    t = Tables(spark, tables_dir)
    return validation.unknown_shift_ids(t.operational_metrics, t.staffing_metrics)


def order_lines_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line beside its menu row; lines with NULL or unknown item ids drop out."""
    t = Tables(spark, tables_dir)
    return lookups.order_lines_with_items(t.order_details, t.menu_items)


def ratings_with_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait time beside each rating of the same order: order_id, wait_time, ratings."""
    t = Tables(spark, tables_dir)
    return lookups.ratings_with_wait_times(t.operational_metrics, t.customer_feedback)


def staffing_vs_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and mean prep and wait time per staff_count."""
    t = Tables(spark, tables_dir)
    return lookups.staffing_vs_delay(t.operational_metrics, t.staffing_metrics)


def never_ordered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu rows whose id is on no order line."""
    t = Tables(spark, tables_dir)
    return lookups.never_ordered_items(t.menu_items, t.order_details)


def lines_without_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order has no feedback row; NULL order ids are kept."""
    t = Tables(spark, tables_dir)
    return lookups.lines_without_feedback(t.order_details, t.customer_feedback)


def peak_shifts_with_high_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts at workload ``level`` staffed by more than ``n``."""
    t = Tables(spark, tables_dir)
    return lookups.peak_shifts_with_high_staff(t.staffing_metrics)


def item_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prep and wait time per line with its item; timings without lines keep a NULL item."""
    t = Tables(spark, tables_dir)
    return lookups.item_timings(t.operational_metrics, t.order_details, t.menu_items)


def orders_in_understaffed_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing rows served by shifts with fewer than ``n`` staff."""
    t = Tables(spark, tables_dir)
    return lookups.orders_in_understaffed_shifts(t.operational_metrics, t.staffing_metrics)


def slow_order_wait_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait per category over only the orders that waited longer than the overall mean."""
    t = Tables(spark, tables_dir)
    return lookups.slow_order_wait_by_category(t.operational_metrics, t.order_details, t.menu_items)


def shifts_with_most_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts ranked by real complaints on their orders; ties share a rank."""
    t = Tables(spark, tables_dir)
    return lookups.shifts_with_most_complaints(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of line prices per category (exact decimal); NULL category is one group."""
    t = Tables(spark, tables_dir)
    return kpis.revenue_by_category(t.order_details, t.menu_items)


def best_selling_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` names with the most lines; ties broken by name."""
    t = Tables(spark, tables_dir)
    return kpis.best_selling_items(t.order_details, t.menu_items)


def least_selling_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` sold names with the fewest lines; ties broken by name."""
    t = Tables(spark, tables_dir)
    return kpis.least_selling_items(t.order_details, t.menu_items)


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue divided by the distinct orders with a matched line; NULL when none."""
    t = Tables(spark, tables_dir)
    return kpis.average_order_value(t.order_details, t.menu_items)


def prep_time_by_order_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean prep time per exact order_type value."""
    t = Tables(spark, tables_dir)
    return kpis.prep_time_by_order_type(t.operational_metrics)


def wait_time_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait per shift period."""
    t = Tables(spark, tables_dir)
    return kpis.wait_time_by_period(t.operational_metrics, t.staffing_metrics)


def complaint_rate_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of feedback rows with a real complaint, per period."""
    t = Tables(spark, tables_dir)
    return kpis.complaint_rate_by_period(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def rating_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per experience level, best first."""
    t = Tables(spark, tables_dir)
    return kpis.rating_by_experience(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def feedback_orders_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback rows joined to a shift, per period: how the orders-handled figure counts orders."""
    t = Tables(spark, tables_dir)
    return kpis.feedback_orders_by_period(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def volume_weighted_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count times summed price per category, highest first."""
    t = Tables(spark, tables_dir)
    return kpis.volume_weighted_category_revenue(t.order_details, t.menu_items)


def orders_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per period, with or without feedback."""
    t = Tables(spark, tables_dir)
    return kpis.orders_by_period(t.operational_metrics, t.staffing_metrics)


def approx_distinct_orders_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per period (relative std. error ``rsd``)."""
    t = Tables(spark, tables_dir)
    return kpis.approx_distinct_orders_by_period(t.operational_metrics, t.staffing_metrics)


def top_revenue_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories whose revenue equals the highest non-NULL revenue."""
    t = Tables(spark, tables_dir)
    return kpis.top_revenue_category(t.order_details, t.menu_items)


def wait_exceeds_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing rows whose wait exceeds the prep time by more than ``gap`` minutes."""
    t = Tables(spark, tables_dir)
    return conditions.wait_exceeds_prep(t.operational_metrics)


def items_ordered_at_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names ordered at least once in a shift at workload ``level``."""
    t = Tables(spark, tables_dir)
    return conditions.items_ordered_at_peak(t.staffing_metrics, t.operational_metrics, t.order_details, t.menu_items)


def items_ordered_only_at_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose every shift-linked line was served at workload ``level``."""
    t = Tables(spark, tables_dir)
    return conditions.items_ordered_only_at_peak(t.staffing_metrics, t.operational_metrics, t.order_details, t.menu_items)


def slow_orders_with_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders above the mean wait of all timings that carry a real complaint."""
    t = Tables(spark, tables_dir)
    return conditions.slow_orders_with_complaints(t.operational_metrics, t.customer_feedback)


def junior_shifts_rated_well(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings above ``n`` on orders served by shifts at experience ``level``."""
    t = Tables(spark, tables_dir)
    return conditions.junior_shifts_rated_well(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def wait_time_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low below ``low``, Medium up to ``high`` inclusive, otherwise (NULL too) High."""
    t = Tables(spark, tables_dir)
    return conditions.wait_time_bands(t.operational_metrics)


def slow_prep_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose line-weighted mean prep time exceeds the mean of all timings."""
    t = Tables(spark, tables_dir)
    return conditions.slow_prep_items(t.operational_metrics, t.order_details, t.menu_items)


def busy_understaffed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods whose orders in shifts of fewer than ``n`` staff exceed the per-code mean."""
    t = Tables(spark, tables_dir)
    return conditions.busy_understaffed_periods(t.staffing_metrics, t.operational_metrics)


def busy_understaffed_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single shifts of fewer than ``n`` staff whose orders exceed the per-code mean."""
    t = Tables(spark, tables_dir)
    return conditions.busy_understaffed_shifts(t.staffing_metrics, t.operational_metrics)


def staffing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts staffed above the mean staff count yet at workload ``level``."""
    t = Tables(spark, tables_dir)
    return conditions.staffing_anomalies(t.staffing_metrics)


def top_night_complaint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-NULL complaint value in ``period``; '' can win."""
    t = Tables(spark, tables_dir)
    return conditions.top_night_complaint(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def top_night_complaint_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent real complaint in ``period`` ('' left out)."""
    t = Tables(spark, tables_dir)
    return conditions.top_night_complaint_nonblank(t.customer_feedback, t.operational_metrics, t.staffing_metrics)


def item_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names ranked by revenue within their category (ties share a rank, NULL last)."""
    t = Tables(spark, tables_dir)
    return windows.item_revenue_rank(t.menu_items, t.order_details)


def period_rating_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods ranked by mean rating ascending (1 = worst), highest rank listed first."""
    t = Tables(spark, tables_dir)
    return windows.period_rating_rank(t.staffing_metrics, t.operational_metrics, t.customer_feedback)


def best_rated_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods whose mean rating equals the best non-NULL mean."""
    t = Tables(spark, tables_dir)
    return windows.best_rated_period(t.staffing_metrics, t.operational_metrics, t.customer_feedback)


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order and its running total in order-id order."""
    t = Tables(spark, tables_dir)
    return windows.running_revenue(t.menu_items, t.order_details)


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category and its percent of the grand total, exact and rounded half up."""
    t = Tables(spark, tables_dir)
    return windows.category_revenue_share(t.menu_items, t.order_details)


def second_best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names at rank ``n`` by lines sold within their category."""
    t = Tables(spark, tables_dir)
    return windows.second_best_seller(t.menu_items, t.order_details)


def moving_average_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait per order with lines, and a three-order moving mean over descending ids."""
    t = Tables(spark, tables_dir)
    return windows.moving_average_wait(t.operational_metrics, t.order_details)


def item_sales_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of every item name by lines sold, most first."""
    t = Tables(spark, tables_dir)
    return windows.item_sales_dense_rank(t.menu_items, t.order_details)


def orders_above_shift_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing rows that waited longer than their shift's mean, shown with that mean."""
    t = Tables(spark, tables_dir)
    means = windows.mean_wait_per_shift(t.operational_metrics)
    stored = write_table(means, os.path.join(run_folder(spark, "orders_above_shift_average"), "shift_means"))
    return windows.orders_above_shift_average(t.operational_metrics, stored)


def cumulative_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and cumulative real complaints by order date, counted once per order line."""
    t = Tables(spark, tables_dir)
    return windows.cumulative_complaints(t.customer_feedback, t.order_details)


def complaint_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and cumulative real complaints by order date, each complaint counted once per date."""
    t = Tables(spark, tables_dir)
    return windows.complaint_trend(t.customer_feedback, t.order_details)


def wait_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait per category over all matched lines, highest first (line-weighted)."""
    t = Tables(spark, tables_dir)
    return windows.wait_by_category(t.operational_metrics, t.order_details, t.menu_items)


def dictionary_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the key rules: unique menu and line ids, and line items that exist on the menu."""
    t = Tables(spark, tables_dir)
    return audit.dictionary_conformance(t.menu_items, t.order_details)


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and mean wait per hour of day of the order time."""
    t = Tables(spark, tables_dir)
    return bottlenecks.hourly_order_profile(t.order_details, t.operational_metrics)


def shift_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per staff member on each shift, heaviest first, with the mean wait."""
    t = Tables(spark, tables_dir)
    return bottlenecks.shift_load(t.operational_metrics, t.staffing_metrics)


def complaint_rate_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of feedback rows with a real complaint, per item name, most complained first."""
    t = Tables(spark, tables_dir)
    return bottlenecks.complaint_rate_by_item(t.customer_feedback, t.order_details, t.menu_items)
