"""Every query against its reference statement in DuckDB, on the small and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every column
the analyses touch.
"""

from __future__ import annotations

import os

import pytest

from opsight.jobs import layoffs as layoff_jobs
from opsight.jobs import orders as order_jobs
from opsight.jobs import restaurant as restaurant_jobs
from opsight.jobs import tables as table_jobs
from opsight.plans import audit, bottlenecks, companies, conditions, kpis, layoffs, lookups, orders, quarantine
from opsight.plans import shifts, validation, windows
from tests.compare import assert_matches, duckdb_over

IMPACT_ORDER = ["max_laid_off", "max_funds", "sum_laid_off", "sum_funds"]

# (query, reference statement, columns whose order the result promises)
CASES = [
    ("duplicate_feedback_orders", validation.DUPLICATE_FEEDBACK_ORDERS_SQL, None),
    ("order_line_count", validation.ORDER_LINE_COUNT_SQL, None),
    ("lines_without_metrics_not_in", validation.LINES_WITHOUT_METRICS_NOT_IN_SQL, None),
    ("lines_without_metrics", validation.LINES_WITHOUT_METRICS_SQL, None),
    ("invalid_prices", validation.INVALID_PRICES_SQL, None),
    ("ratings_out_of_range", validation.RATINGS_OUT_OF_RANGE_SQL, None),
    ("negative_durations", validation.NEGATIVE_DURATIONS_SQL, None),
    ("conflicting_item_prices", validation.CONFLICTING_ITEM_PRICES_SQL, None),
    ("orders_with_many_complaints", validation.ORDERS_WITH_MANY_COMPLAINTS_SQL, None),
    ("null_complaints_filtered", validation.NULL_COMPLAINTS_FILTERED_SQL, None),
    ("null_complaints_conditional", validation.NULL_COMPLAINTS_CONDITIONAL_SQL, None),
    ("wait_time_outliers", validation.WAIT_TIME_OUTLIERS_SQL, None),
    ("unknown_shift_ids", validation.UNKNOWN_SHIFT_IDS_SQL, None),
    ("order_lines_with_items", lookups.ORDER_LINES_WITH_ITEMS_SQL, None),
    ("ratings_with_wait_times", lookups.RATINGS_WITH_WAIT_TIMES_SQL, None),
    ("staffing_vs_delay", lookups.STAFFING_VS_DELAY_SQL, None),
    ("never_ordered_items", lookups.NEVER_ORDERED_ITEMS_SQL, None),
    ("lines_without_feedback", lookups.LINES_WITHOUT_FEEDBACK_SQL, None),
    ("peak_shifts_with_high_staff", lookups.PEAK_SHIFTS_WITH_HIGH_STAFF_SQL, None),
    ("item_timings", lookups.ITEM_TIMINGS_SQL, None),
    ("orders_in_understaffed_shifts", lookups.ORDERS_IN_UNDERSTAFFED_SHIFTS_SQL, None),
    ("slow_order_wait_by_category", lookups.SLOW_ORDER_WAIT_BY_CATEGORY_SQL, None),
    ("shifts_with_most_complaints", lookups.SHIFTS_WITH_MOST_COMPLAINTS_SQL, None),
    ("revenue_by_category", kpis.REVENUE_BY_CATEGORY_SQL, None),
    ("best_selling_items", kpis.BEST_SELLING_ITEMS_SQL, ["item_name", "sales"]),
    ("least_selling_items", kpis.LEAST_SELLING_ITEMS_SQL, ["item_name", "sales"]),
    ("average_order_value", kpis.AVERAGE_ORDER_VALUE_SQL, None),
    ("prep_time_by_order_type", kpis.PREP_TIME_BY_ORDER_TYPE_SQL, None),
    ("wait_time_by_period", kpis.WAIT_TIME_BY_PERIOD_SQL, None),
    ("complaint_rate_by_period", kpis.COMPLAINT_RATE_BY_PERIOD_SQL, None),
    ("rating_by_experience", kpis.RATING_BY_EXPERIENCE_SQL, ["avg_ratings"]),
    ("feedback_orders_by_period", kpis.FEEDBACK_ORDERS_BY_PERIOD_SQL, None),
    ("volume_weighted_category_revenue", kpis.VOLUME_WEIGHTED_CATEGORY_REVENUE_SQL, ["total_revenue"]),
    ("orders_by_period", kpis.ORDERS_BY_PERIOD_SQL, None),
    ("top_revenue_category", kpis.TOP_REVENUE_CATEGORY_SQL, None),
    ("wait_exceeds_prep", conditions.WAIT_EXCEEDS_PREP_SQL, None),
    ("items_ordered_at_peak", conditions.ITEMS_ORDERED_AT_PEAK_SQL, None),
    ("items_ordered_only_at_peak", conditions.ITEMS_ORDERED_ONLY_AT_PEAK_SQL, None),
    ("slow_orders_with_complaints", conditions.SLOW_ORDERS_WITH_COMPLAINTS_SQL, None),
    ("junior_shifts_rated_well", conditions.JUNIOR_SHIFTS_RATED_WELL_SQL, None),
    ("wait_time_bands", conditions.WAIT_TIME_BANDS_SQL, None),
    ("slow_prep_items", conditions.SLOW_PREP_ITEMS_SQL, None),
    ("busy_understaffed_periods", conditions.BUSY_UNDERSTAFFED_PERIODS_SQL, None),
    ("busy_understaffed_shifts", conditions.BUSY_UNDERSTAFFED_SHIFTS_SQL, None),
    ("staffing_anomalies", conditions.STAFFING_ANOMALIES_SQL, None),
    ("top_night_complaint", conditions.TOP_NIGHT_COMPLAINT_SQL, None),
    ("top_night_complaint_nonblank", conditions.TOP_NIGHT_COMPLAINT_NONBLANK_SQL, None),
    ("item_revenue_rank", windows.ITEM_REVENUE_RANK_SQL, ["category", "revenue_rank"]),
    ("period_rating_rank", windows.PERIOD_RATING_RANK_SQL, ["avg_ratings_rank"]),
    ("best_rated_period", windows.BEST_RATED_PERIOD_SQL, None),
    ("running_revenue", windows.RUNNING_REVENUE_SQL, None),
    ("category_revenue_share", windows.CATEGORY_REVENUE_SHARE_SQL, None),
    ("second_best_seller", windows.SECOND_BEST_SELLER_SQL, None),
    ("moving_average_wait", windows.MOVING_AVERAGE_WAIT_SQL, None),
    ("item_sales_dense_rank", windows.ITEM_SALES_DENSE_RANK_SQL, None),
    ("orders_above_shift_average", windows.ORDERS_ABOVE_SHIFT_AVERAGE_SQL, None),
    ("cumulative_complaints", windows.CUMULATIVE_COMPLAINTS_SQL, ["order_date"]),
    ("complaint_trend", windows.COMPLAINT_TREND_SQL, ["order_date"]),
    ("wait_by_category", windows.WAIT_BY_CATEGORY_SQL, ["avg_wait_time"]),
    ("dictionary_conformance", audit.DICTIONARY_CONFORMANCE_SQL, None),
    ("layoff_extremes", layoffs.LAYOFF_EXTREMES_SQL, None),
    ("full_layoffs_by_size", layoffs.FULL_LAYOFFS_BY_SIZE_SQL, ["total_laid_off"]),
    ("full_layoffs_by_funding", layoffs.FULL_LAYOFFS_BY_FUNDING_SQL, ["funds_raised_millions"]),
    ("layoffs_by_company", layoffs.LAYOFFS_BY_COMPANY_SQL, ["sum_laid_off"]),
    ("layoffs_by_country", layoffs.LAYOFFS_BY_COUNTRY_SQL, ["sum_laid_off"]),
    ("funding_by_country", layoffs.FUNDING_BY_COUNTRY_SQL, ["sum_funds"]),
    ("daily_layoff_peaks", layoffs.DAILY_LAYOFF_PEAKS_SQL, None),
    ("layoff_date_range", layoffs.LAYOFF_DATE_RANGE_SQL, None),
    ("yearly_layoff_peaks", layoffs.YEARLY_LAYOFF_PEAKS_SQL, None),
    ("yearly_layoff_totals", layoffs.YEARLY_LAYOFF_TOTALS_SQL, None),
    ("industry_impact", layoffs.INDUSTRY_IMPACT_SQL, IMPACT_ORDER),
    ("stage_impact", layoffs.STAGE_IMPACT_SQL, IMPACT_ORDER),
    ("layoff_fraction_by_company", layoffs.LAYOFF_FRACTION_BY_COMPANY_SQL, ["sum_pct"]),
    ("layoff_fraction_by_country", layoffs.LAYOFF_FRACTION_BY_COUNTRY_SQL, ["sum_pct"]),
    ("layoff_seasonality", layoffs.LAYOFF_SEASONALITY_SQL, ["month"]),
    ("monthly_layoffs", layoffs.MONTHLY_LAYOFFS_SQL, ["month"]),
    ("rolling_monthly_layoffs", layoffs.ROLLING_MONTHLY_LAYOFFS_SQL, ["month"]),
    ("top_companies_per_year", layoffs.TOP_COMPANIES_PER_YEAR_SQL, None),
    ("table_scan", table_jobs.TABLE_SCAN_SQL, None),
    ("ingest_order_lines", table_jobs.INGEST_ORDER_LINES_SQL, None),
    ("add_shift_column", shifts.ADD_SHIFT_COLUMN_SQL, None),
    ("shift_scorecard", windows.SHIFT_SCORECARD_SQL, None),
    ("period_kpi_summary", windows.PERIOD_KPI_SUMMARY_SQL, None),
    ("layoff_breakdowns", layoffs.LAYOFF_BREAKDOWNS_SQL, None),
    ("restaurant_quality_audit", audit.RESTAURANT_QUALITY_AUDIT_SQL, None),
    ("hourly_order_profile", bottlenecks.HOURLY_ORDER_PROFILE_SQL, ["hour"]),
    ("shift_load", bottlenecks.SHIFT_LOAD_SQL, ["load_rank", "shift_id"]),
    ("layoff_waves", layoffs.LAYOFF_WAVES_SQL, ["month"]),
    ("layoff_rounds", layoffs.LAYOFF_ROUNDS_SQL, None),
    ("complaint_rate_by_item", bottlenecks.COMPLAINT_RATE_BY_ITEM_SQL, ["complaint_percentage"]),
    ("order_facts", orders.ORDER_FACTS_SQL, None),
    ("items_bought_together", orders.ITEMS_BOUGHT_TOGETHER_SQL, None),
    ("orders_in_progress", orders.ORDERS_IN_PROGRESS_SQL, None),
    ("complaint_streaks", orders.COMPLAINT_STREAKS_SQL, None),
    ("clean_layoffs", companies.CLEAN_LAYOFFS_SQL, None),
    ("company_aliases", companies.COMPANY_ALIASES_SQL, None),
    ("quarantine_invalid_rows", quarantine.QUARANTINE_INVALID_ROWS_SQL, None),
]


def job(name):
    for module in (restaurant_jobs, order_jobs, layoff_jobs, table_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, duckdb_over(tables_dir)


@pytest.mark.parametrize("name,sql,order_by", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference(spark, tables, name, sql, order_by):
    tables_dir, con = tables
    assert_matches(job(name)(spark, tables_dir), con, sql, order_by)
