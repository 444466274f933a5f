"""Edge cases on hand-built rows: NULLs, blanks, ties, empty tables and bounds."""

from __future__ import annotations

from decimal import Decimal

from opsight.plans import conditions, kpis, layoffs, lookups, validation, windows

OD = "order_details_id long, order_id long, order_date string, order_time string, item_id long"
OM = "order_id long, order_type string, prep_time int, wait_time int, shift_id string"
CF = "order_id long, ratings int, complaint_type string"
SM = "shift_id string, shift_time string, staff_count int, experience_level string, workload_level string"
MI = "menu_item_id long, item_name string, category string, price decimal(10,2)"
LO = (
    "company string, industry string, country string, stage string, date date, "
    "total_laid_off int, percentage_laid_off decimal(5,4), funds_raised_millions int"
)


def lines(spark, *order_ids):
    return spark.createDataFrame([(i, o, "1/1/23", "1:00:00 PM", 101) for i, o in enumerate(order_ids)], OD)


def timings(spark, *order_ids):
    return spark.createDataFrame([(o, "Dine-in", 5, 10, "S001") for o in order_ids], OM)


def test_not_in_follows_three_valued_logic(spark):
    od = lines(spark, 1, 2, None)
    assert validation.lines_without_metrics_not_in(od, timings(spark)).count() == 3  # empty: every line
    assert validation.lines_without_metrics_not_in(od, timings(spark, 1, None)).count() == 0  # a NULL key
    got = validation.lines_without_metrics_not_in(od, timings(spark, 1, 1))
    assert [r.order_id for r in got.collect()] == [2]  # the NULL-keyed line is not returned
    plain = validation.lines_without_metrics(od, timings(spark, 1, 1))
    assert sorted(r.order_id for r in plain.collect() if r.order_id is not None) == [2]
    assert plain.where("order_id IS NULL").count() == 1


def test_null_complaint_counts_on_empty_table(spark):
    empty = spark.createDataFrame([], CF)
    assert validation.null_complaints_filtered(empty).collect()[0][0] == 0
    assert validation.null_complaints_conditional(empty).collect()[0][0] is None
    cf = spark.createDataFrame([(1, 3, None), (1, 3, None), (2, 4, ""), (3, 5, "Long wait")], CF)
    assert validation.null_complaints_filtered(cf).collect()[0][0] == 2
    assert validation.null_complaints_conditional(cf).collect()[0][0] == 2


def test_complaint_counting_rules(spark):
    # Made-up feedback rows: '' counts as a value, NULL does not.
    cf = spark.createDataFrame([(1, 5, "")] * 3 + [(1, 5, None)] * 5 + [(2, 1, "x")] * 4, CF)
    got = {r.order_id: r.complaints for r in validation.orders_with_many_complaints(cf).collect()}
    assert got == {2: 4}
    cf2 = spark.createDataFrame([(1, 5, "")] * 4, CF)
    assert validation.orders_with_many_complaints(cf2).count() == 1


def test_wait_time_bands_bounds_and_null(spark):
    om = spark.createDataFrame([(1, "a", 1, w, "S001") for w in [-3, 9, 10, 20, 21, None]], OM)
    got = [r.wait_time_category for r in conditions.wait_time_bands(om).orderBy("wait_time").collect()]
    assert got == ["High", "Low", "Low", "Medium", "Medium", "High"]


def test_top_night_complaint_blank_can_win(spark):
    sm = spark.createDataFrame([("S001", "Night", 2, "Mixed", "Low")], SM)
    om = timings(spark, 1, 2, 3)
    cf = spark.createDataFrame(
        [(1, 5, ""), (2, 5, ""), (3, 5, "b"), (3, 4, "a"), (2, 4, "a"), (1, 1, None), (1, 1, None), (1, 1, None)], CF
    )
    assert conditions.top_night_complaint(cf, om, sm).collect()[0][:] == ("", 2)
    # Without blanks, 'a' (2) beats 'b' (1).
    assert conditions.top_night_complaint_nonblank(cf, om, sm).collect()[0][:] == ("a", 2)


def test_revenue_share_sums_to_100_and_zero_total_is_null(spark):
    mi = spark.createDataFrame(
        [(101, "A", "X", Decimal("1.00")), (102, "B", "Y", Decimal("2.00")), (103, "C", None, Decimal("0.00"))], MI
    )
    od = spark.createDataFrame([(i, i, "1/1/23", "1:00:00 PM", item) for i, item in enumerate([101, 102, 102, 103])], OD)
    share = {r.category: r.revenue_pct for r in windows.category_revenue_share(mi, od).collect()}
    assert share == {"X": 20.0, "Y": 80.0, None: 0.0}
    mi0 = spark.createDataFrame([(101, "A", "X", Decimal("0.00"))], MI)
    assert windows.category_revenue_share(mi0, od).collect()[0].revenue_pct is None


def test_running_total_ends_at_total_revenue(spark, data_root):
    import os

    from opsight.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    running = windows.running_revenue(t.menu_items, t.order_details)
    last = running.orderBy("order_id", ascending=False).first().running_total
    total = kpis.revenue_by_category(t.order_details, t.menu_items).agg({"total_revenue": "sum"}).first()[0]
    assert last == total


def test_only_at_peak_is_subset_of_at_peak(spark, data_root):
    import os

    from opsight.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    only = {r.item_name for r in conditions.items_ordered_only_at_peak(t.staffing_metrics, t.operational_metrics, t.order_details, t.menu_items).collect()}
    some = {r.item_name for r in conditions.items_ordered_at_peak(t.staffing_metrics, t.operational_metrics, t.order_details, t.menu_items).collect()}
    assert only <= some


def test_scorecard_ties_take_the_else_label(spark):
    sm = spark.createDataFrame([("S001", "Night", 2, "Mixed", "Low"), ("S002", "Day", 2, "Mixed", "Low")], SM)
    om = spark.createDataFrame([(1, "a", 1, 10, "S001"), (2, "a", 1, 10, "S002")], OM)
    cf = spark.createDataFrame([(1, 4, None), (2, 4, None)], CF)
    rows = windows.shift_scorecard(sm, om, cf).collect()
    assert {(r.wait_time_performance, r.rating_performance) for r in rows} == {("Better than overall", "Worse than overall")}


def test_scorecard_rounds_half_up(spark):
    sm = spark.createDataFrame([("S001", "Night", 2, "Mixed", "Low")], SM)
    # Waits 1, 2 average 1.5 (overall rounds to 2); ratings 1, 1, 2, 1 average 1.25 (shift shows 1.25).
    om = spark.createDataFrame([(1, "a", 1, 1, "S001"), (2, "a", 1, 2, "S001")], OM)
    cf = spark.createDataFrame([(1, 1, None), (2, 1, None), (2, 2, None), (1, 1, None)], CF)
    row = windows.shift_scorecard(sm, om, cf).collect()[0]
    assert (row.shift_avg_wait_time, row.overall_avg_wait_time, row.shift_avg_ratings, row.overall_avg_rating) == (1.5, 2.0, 1.25, 1.0)


def test_top_companies_keeps_ties_and_ranks_null_last(spark):
    import datetime

    d = datetime.date(2022, 5, 1)
    rows = [(c, "i", "US", "Seed", d, n, None, None) for c, n in
            [("a", 10), ("b", 10), ("c", 9), ("d", 8), ("e", 7), ("f", 6), ("g", None), ("h", 5)]]
    lo = spark.createDataFrame(rows, LO)
    got = {r.company: r.ranking for r in layoffs.top_companies_per_year(lo, n=5).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4, "f": 5}
    got6 = {r.company: r.ranking for r in layoffs.top_companies_per_year(lo, n=7).collect()}
    assert got6["h"] == 6 and got6["g"] == 7


def test_second_best_seller_ties(spark):
    mi = spark.createDataFrame([(101, "A", "X", Decimal(1)), (102, "B", "X", Decimal(1)), (103, "C", "Y", Decimal(1)),
                                (104, "D", "Y", Decimal(1)), (105, "E", "Y", Decimal(1))], MI)
    items = [101, 102, 103, 103, 104, 105]
    od = spark.createDataFrame([(i, i, "1/1/23", "1:00:00 PM", it) for i, it in enumerate(items)], OD)
    got = sorted((r.category, r.item_name) for r in windows.second_best_seller(mi, od).collect())
    # X: A and B tie for first, so no second; Y: C first, D and E tie for second.
    assert got == [("Y", "D"), ("Y", "E")]


def test_never_ordered_items_ignores_null_item_ids(spark):
    mi = spark.createDataFrame([(101, "A", "X", Decimal(1)), (102, "B", "X", Decimal(1)), (102, "B2", "X", Decimal(1))], MI)
    od = spark.createDataFrame([(1, 1, "1/1/23", "1:00:00 PM", 101), (2, 1, "1/1/23", "1:00:00 PM", None)], OD)
    assert sorted(r.item_name for r in lookups.never_ordered_items(mi, od).collect()) == ["B", "B2"]


def test_busy_understaffed_baseline_counts_null_and_unknown_codes(spark):
    sm = spark.createDataFrame([("S001", "Night", 2, "Mixed", "Low"), ("S002", "Day", 9, "Mixed", "Low")], SM)
    rows = [(i, "a", 1, 1, s) for i, s in enumerate(["S001"] * 5 + ["S002"] * 5 + [None] + ["S999"])]
    om = spark.createDataFrame(rows, OM)
    # Groups: S001 5, S002 5, NULL 1, S999 1 -> mean 3; S001 (5 rows, 2 staff) qualifies.
    got = [(r.shift_time, r.order_count) for r in conditions.busy_understaffed_periods(sm, om).collect()]
    assert got == [("Night", 5)]


def test_audit_counts_equal_the_detailed_check_queries(spark, data_root):
    import os

    from opsight.plans.audit import restaurant_quality_audit
    from opsight.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    mi, od, om, cf, sm = t.menu_items, t.order_details, t.operational_metrics, t.customer_feedback, t.staffing_metrics
    audit = {r.check_name: r.violations for r in restaurant_quality_audit(mi, od, om, cf, sm).collect()}
    expected = {
        "duplicate_feedback_orders": validation.duplicate_feedback_orders(cf).count(),
        "lines_without_metrics": validation.lines_without_metrics(od, om).count(),
        "invalid_prices": validation.invalid_prices(mi).count(),
        "ratings_out_of_range": validation.ratings_out_of_range(cf).count(),
        "negative_durations": validation.negative_durations(om).count(),
        "conflicting_item_prices": validation.conflicting_item_prices(mi).count(),
        "orders_with_many_complaints": validation.orders_with_many_complaints(cf).count(),
        "null_complaints_filtered": validation.null_complaints_filtered(cf).first()[0],
        "wait_time_outliers": validation.wait_time_outliers(om).count(),
        "unknown_shift_ids": validation.unknown_shift_ids(om, sm).agg({"order_count": "sum"}).first()[0],
    }
    assert audit == expected
    assert all(v > 0 for v in expected.values())


def test_invariants_on_odd_tables(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from opsight.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    od, om, cf, mi = t.order_details, t.operational_metrics, t.customer_feedback, t.menu_items
    # Revenue shares add up to 100 within rounding.
    total = windows.category_revenue_share(mi, od).agg(F.sum("revenue_pct")).first()[0]
    assert abs(total - 100) < 0.01 * windows.category_revenue_share(mi, od).count()
    # NOT IN and the plain anti join agree once NULL keys are out of both sides.
    od_keys = od.where("order_id IS NOT NULL")
    om_keys = om.where("order_id IS NOT NULL")
    a = validation.lines_without_metrics_not_in(od_keys, om_keys)
    b = validation.lines_without_metrics(od_keys, om_keys)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Both NULL-complaint counts agree on a non-empty table.
    assert validation.null_complaints_filtered(cf).first()[0] == validation.null_complaints_conditional(cf).first()[0]
    # Every second-best seller carries rank 2.
    assert windows.second_best_seller(mi, od).where("ranking <> 2").count() == 0


def test_complaint_trends_count_per_date_and_per_line(spark):
    import datetime

    od = spark.createDataFrame(
        [(1, 1, "1/1/23", "1:00:00 PM", 101), (2, 1, "01/01/23", "1:00:00 PM", 102), (3, 1, "bad", "1:00:00 PM", 101),
         (4, 2, "1/2/23", "1:00:00 PM", 101)], OD)
    cf = spark.createDataFrame([(1, 5, "Long wait"), (1, 4, "Cold food"), (1, 4, ""), (2, 3, "x"), (3, 1, "y")], CF)
    d1, d2 = datetime.date(2023, 1, 1), datetime.date(2023, 1, 2)
    once = [tuple(r) for r in windows.complaint_trend(cf, od).collect()]
    assert once == [(None, 2, 2), (d1, 2, 4), (d2, 1, 5)]
    per_line = [tuple(r) for r in windows.cumulative_complaints(cf, od).collect()]
    assert per_line == [(None, 2, 2), (d1, 4, 6), (d2, 1, 7)]


def test_layoff_breakdown_agrees_with_single_dimension_queries(spark, data_root):
    import os

    from opsight.sources.tables import read_table

    lo = read_table(spark, os.path.join(data_root, "odd"), "layoffs")
    rows = layoffs.layoff_breakdowns(lo).collect()

    def dimension(name, measure):
        return {r.value: r[measure] for r in rows if r.dimension == name}

    assert dimension("company", "sum_laid_off") == {r.company: r.sum_laid_off for r in layoffs.layoffs_by_company(lo).collect()}
    assert dimension("country", "sum_funds") == {r.country: r.sum_funds for r in layoffs.funding_by_country(lo).collect()}
    assert dimension("country", "sum_pct") == {r.country: r.sum_pct for r in layoffs.layoff_fraction_by_country(lo).collect()}
    yearly = {None if r.year is None else f"{r.year:04d}": r.sum_laid_off for r in layoffs.yearly_layoff_totals(lo).collect()}
    assert dimension("year", "sum_laid_off") == yearly
    monthly = {r.month: r.sum_laid_off for r in layoffs.monthly_layoffs(lo).collect()}
    assert {k: v for k, v in dimension("month", "sum_laid_off").items() if k is not None} == monthly
    assert dimension("industry", "max_laid_off") == {r.industry: r.max_laid_off for r in layoffs.industry_impact(lo).collect()}


def test_period_summary_agrees_with_the_period_analyses(spark, data_root):
    import os

    from opsight.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    om, sm, cf = t.operational_metrics, t.staffing_metrics, t.customer_feedback
    summary = {r.shift_time: r for r in windows.period_kpi_summary(om, sm, cf).collect()}
    assert set(summary) == {r.shift_time for r in sm.select("shift_time").distinct().collect()}
    for r in kpis.orders_by_period(om, sm).collect():
        assert summary[r.shift_time].orders == r.order_count
    for r in kpis.wait_time_by_period(om, sm).collect():
        assert abs(summary[r.shift_time].avg_wait_time - r.avg_wait_time) < 1e-9
    for r in kpis.feedback_orders_by_period(cf, om, sm).collect():
        assert summary[r.shift_time].feedback_rows == r.order_count
    for r in kpis.complaint_rate_by_period(cf, om, sm).collect():
        assert abs(summary[r.shift_time].complaint_percentage - r.complaint_percentage) < 1e-9


def test_shift_load_ranks_by_orders_per_staff(spark):
    from opsight.plans.bottlenecks import shift_load

    sm = spark.createDataFrame(
        [("S001", "Night", 2, "Mixed", "Low"), ("S002", "Day", 4, "Mixed", "Low"), ("S003", "Day", 0, "Mixed", "Low")], SM
    )
    # S001: 4 distinct orders / 2 staff = 2; S002: 4 / 4 = 1; S003 has no staff, so no ratio.
    rows = [(o, s) for o, s in [(1, "S001"), (2, "S001"), (3, "S001"), (4, "S001"), (4, "S001"),
                                (5, "S002"), (6, "S002"), (7, "S002"), (8, "S002"), (9, "S003")]]
    om = spark.createDataFrame([(o, "a", 1, 10, s) for o, s in rows], OM)
    got = [(r.shift_id, r.orders, r.orders_per_staff, r.load_rank) for r in shift_load(om, sm).collect()]
    assert got == [("S001", 4, 2.0, 1), ("S002", 4, 1.0, 2), ("S003", 1, None, 3)]


def test_layoff_waves_compare_with_the_trailing_months(spark):
    import datetime

    totals = {(2022, 1): 100, (2022, 2): 100, (2022, 3): 400, (2022, 5): 100, (2023, 4): 1000}
    rows = [("c", "i", "US", "Seed", datetime.date(y, m, 1), n, None, None) for (y, m), n in totals.items()]
    lo = spark.createDataFrame(rows, LO)
    got = [(r.month, r.total_off, r.trailing_avg) for r in layoffs.layoff_waves(lo).collect()]
    # March: 400 > 1.5 * mean(100, 100). May: 100 < 1.5 * 600 / 4. April 2023: the trailing
    # twelve months hold 100 in May 2022 and eleven quiet months. January has no earlier month.
    assert got == [("2022-03", 400, 100.0), ("2023-04", 1000, 100 / 12)]
