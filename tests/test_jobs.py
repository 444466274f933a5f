"""Writing jobs, the shift backfill, CSV ingest and the streaming jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from opsight.jobs import tables as table_jobs
from opsight.operators.joins import BROADCAST_MAX_ROWS
from opsight.plans import kpis, shifts, windows
from opsight.sources.csv_files import read_csv, write_csv
from opsight.sources.order_lines import type_order_lines
from opsight.sources.schemas import MENU_ITEMS, ORDER_DETAILS_RAW, ORDER_DETAILS_TYPED
from opsight.sources.sinks import write_table_version
from opsight.sources.tables import Tables, read_table
from opsight.streaming.alerts import live_wait_alerts
from opsight.streaming.complaints import complaint_trend_stream
from opsight.streaming.order_lines import _append_new_rows, _not_held, ingest_order_line_files, read_order_lines
from opsight.streaming.revenue import daily_revenue_stream


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up menu rows with blanks, padding, accents, quotes and NULLs.
    rows = [
        (1, "  padded  ", "Grill", Decimal("1.05")),
        (2, "", "Tacos", None),
        (3, 'say "hi", then', None, Decimal("-2.50")),
        (4, "Crème brûlée & café", "Desserts", Decimal("0.00")),
        (None, "no id", "", Decimal("12345678.99")),
    ]
    df = spark.createDataFrame(rows, MENU_ITEMS)
    path = os.path.join(fresh_dir(), "menu_csv")
    write_csv(df, path)
    back = read_csv(spark, path, MENU_ITEMS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_backfill_codes_are_uniform_deterministic_and_join(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    linked = shifts.link_timings_to_shifts(t.operational_metrics)
    assert linked.columns == ["order_id", "order_type", "prep_time", "wait_time", "shift_id"]
    assert linked.count() == t.operational_metrics.count()
    per_order = linked.select("order_id", "shift_id").distinct()
    assert per_order.count() == t.operational_metrics.select("order_id").distinct().count()  # one code per order
    orders = per_order.count()
    shares = per_order.groupBy("shift_id").count().collect()
    assert {r.shift_id for r in shares} == {f"S{i:03d}" for i in range(1, 10)}
    assert all(abs(r["count"] / orders - 1 / 9) < 0.02 for r in shares)
    again = shifts.link_timings_to_shifts(t.operational_metrics.repartition(5))
    assert sorted(again.collect(), key=str) == sorted(linked.collect(), key=str)
    assert shifts.shift_link_check(linked, t.staffing_metrics).count() == linked.count()


def test_table_versions_leave_earlier_versions_unchanged(spark):
    root = os.path.join(fresh_dir(), "timings")
    first = write_table_version(spark.createDataFrame([(1, "a")], "k long, v string"), root)
    second = write_table_version(spark.createDataFrame([(2, "b"), (2, "b")], "k long, v string"), root)
    assert [tuple(r) for r in first.collect()] == [(1, "a")]
    assert sorted(tuple(r) for r in second.collect()) == [(2, "b"), (2, "b")]


def test_ingest_order_lines_writes_typed_table_and_summary(spark, data_root):
    out = fresh_dir()
    typed = table_jobs.ingest_order_lines_to(spark, os.path.join(data_root, "odd"), out)
    raw = read_table(spark, os.path.join(data_root, "odd"), "order_details")
    assert typed.count() == raw.count()
    summary = spark.read.parquet(os.path.join(out, "typing_summary")).first()
    assert summary.lines == raw.count()
    assert summary.null_dates == typed.where(F.col("order_date").isNull()).count() > 0
    assert summary.null_times == typed.where(F.col("order_time").isNull()).count() > 0
    malformed = raw.where(F.col("order_date").isNotNull()).count() - typed.where(F.col("order_date").isNotNull()).count()
    assert summary.malformed_dates == malformed > 0
    assert summary.null_dates - summary.malformed_dates == raw.where(F.col("order_date").isNull()).count()


def _land(df, folder, files):
    df.repartition(files).write.mode("append").parquet(folder)


def test_order_line_stream_survives_restart_without_loss_or_repeats(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "order_details")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    base = fresh_dir()
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    _land(first, landing, 3)
    ingest_order_line_files(spark, landing, work, max_files_per_trigger=1)
    # Stopped; more files arrive, among them a re-sent copy of earlier rows.
    _land(second, landing, 3)
    _land(first.limit(50), landing, 1)
    result = ingest_order_line_files(spark, landing, work, max_files_per_trigger=1)
    want = type_order_lines(raw).distinct()
    assert result.count() == want.count()
    assert result.exceptAll(want).count() == 0 and want.exceptAll(result).count() == 0


def test_stored_lines_are_told_apart_by_every_column_in_small_and_large_batches(spark):
    day = date(2023, 1, 2)
    stored = [(1, 1, day, "13:00:00", 7), (None, 2, None, None, None), (3, 3, day, None, 7)]
    other = [(1, 1, day, "13:00:00", None), (None, 2, day, None, None), (4, 3, day, None, 7)]
    held, fresh = (spark.createDataFrame(rows, ORDER_DETAILS_TYPED) for rows in (stored, stored + other))
    small, large = (_not_held(fresh, held, lines) for lines in (6, BROADCAST_MAX_ROWS + 1))
    assert set(map(tuple, small.collect())) == set(map(tuple, large.collect())) == set(other)
    # Looking for hashes first would shuffle a large batch twice.
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join Left") for df in (small, large)]
    assert joins == [2, 1]


def test_first_lines_are_written_without_a_copy_in_memory(spark, monkeypatch):
    raw = spark.createDataFrame([(1, 1, "1/2/23", "1:00:00 PM", 7), (1, 1, "1/2/23", "1:00:00 PM", 7)], ORDER_DETAILS_RAW)
    kept = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: kept.append(df) or df)
    target = os.path.join(fresh_dir(), "lines")
    write = _append_new_rows(target)
    write(raw, 0)
    assert not kept and read_order_lines(spark, target).count() == 1
    write(raw, 1)
    assert len(kept) == 1 and read_order_lines(spark, target).count() == 1


def test_complaint_stream_equals_batch_with_late_feedback(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    cf = t.customer_feedback
    early, late = cf.randomSplit([0.7, 0.3], seed=5)
    base = fresh_dir()
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    _land(early, landing, 2)
    complaint_trend_stream(spark, landing, t.order_details, work)
    _land(late, landing, 2)
    got = complaint_trend_stream(spark, landing, t.order_details, work, max_files_per_trigger=1)
    want = windows.complaint_trend(cf, t.order_details)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_revenue_stream_equals_batch(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    base = fresh_dir()
    landing = os.path.join(base, "landing")
    _land(t.order_details, landing, 4)
    got = daily_revenue_stream(spark, landing, t.menu_items, os.path.join(base, "work"), max_files_per_trigger=2)
    from opsight.streaming.revenue import revenue_per_date

    want = revenue_per_date(t.order_details, t.menu_items)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_approximate_distinct_orders_within_five_percent(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    exact = {r.shift_time: r.order_count for r in kpis.orders_by_period(t.operational_metrics, t.staffing_metrics).collect()}
    approx = {r.shift_time: r.order_count_estimate for r in kpis.approx_distinct_orders_by_period(t.operational_metrics, t.staffing_metrics).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_shift_backfill_rejects_codes_that_name_no_shift(spark):
    import pytest

    from opsight.sources.schemas import OPERATIONAL_METRICS, STAFFING_METRICS

    base = fresh_dir()
    om = spark.createDataFrame([(i, "Dine-in", 5, 10, None) for i in range(200)], OPERATIONAL_METRICS)
    om.write.parquet(os.path.join(base, "operational_metrics.parquet"))
    # Only eight of the nine shifts exist, so some drawn codes cannot link.
    sm = spark.createDataFrame([(f"S{i:03d}", "Night", 3, "Mixed", "Low") for i in range(1, 9)], STAFFING_METRICS)
    sm.write.parquet(os.path.join(base, "staffing_metrics.parquet"))
    with pytest.raises(ValueError, match="name no shift"):
        table_jobs.shift_backfill_to(spark, base, os.path.join(base, "versions"))
    full = spark.createDataFrame([(f"S{i:03d}", "Night", 3, "Mixed", "Low") for i in range(1, 10)], STAFFING_METRICS)
    other = fresh_dir()
    om.write.parquet(os.path.join(other, "operational_metrics.parquet"))
    full.write.parquet(os.path.join(other, "staffing_metrics.parquet"))
    assert table_jobs.shift_backfill_to(spark, other, os.path.join(other, "versions")).count() == 200


def test_revenue_stream_takes_late_lines_after_restart(spark, data_root):
    from opsight.streaming.revenue import revenue_per_date

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    early, late = t.order_details.randomSplit([0.6, 0.4], seed=11)
    base = fresh_dir()
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    _land(early, landing, 2)
    first = daily_revenue_stream(spark, landing, t.menu_items, work)
    _land(late, landing, 3)
    got = daily_revenue_stream(spark, landing, t.menu_items, work, max_files_per_trigger=1)
    want = revenue_per_date(t.order_details, t.menu_items)
    assert first.count() <= got.count()
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_replayed_complaint_batch_is_not_counted_twice(spark, data_root):
    from opsight.streaming.complaints import store_complaints, stored_trend

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    out_dir = os.path.join(fresh_dir(), "complaints")
    first, second = t.customer_feedback.randomSplit([0.5, 0.5], seed=2)
    store_complaints(first, out_dir, 0)
    store_complaints(second, out_dir, 1)
    once = sorted(stored_trend(spark, out_dir, t.order_details).collect(), key=str)
    store_complaints(second, out_dir, 1)  # the same batch again, as after a crash before its commit
    again = sorted(stored_trend(spark, out_dir, t.order_details).collect(), key=str)
    want = windows.complaint_trend(t.customer_feedback, t.order_details)
    assert once == again == sorted(want.collect(), key=str)


def test_unfinished_attempts_are_never_read(spark):
    from opsight.streaming.common import _attempt_path, read_all_batches, read_latest_batch, write_batch

    out_dir = os.path.join(fresh_dir(), "out")
    rows = spark.range(3)
    partial = rows.where("id = 0")
    assert read_latest_batch(spark, out_dir, rows.schema).count() == 0
    # Named to sort before any real attempt; the second batch has nothing but a partial one.
    partial.write.parquet(_attempt_path(out_dir, 0, "0"))
    partial.write.parquet(_attempt_path(out_dir, 1, "0"))
    assert read_all_batches(spark, out_dir, rows.schema).count() == 0
    write_batch(rows, out_dir, 0)
    assert sorted(r.id for r in read_latest_batch(spark, out_dir, rows.schema).collect()) == [0, 1, 2]
    assert sorted(r.id for r in read_all_batches(spark, out_dir, rows.schema).collect()) == [0, 1, 2]


def test_complaints_count_when_their_order_lines_arrive_later(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    base = fresh_dir()
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    t.customer_feedback.write.parquet(landing)
    assert complaint_trend_stream(spark, landing, t.order_details.limit(0), work).count() == 0
    got = complaint_trend_stream(spark, landing, t.order_details, work)
    want = windows.complaint_trend(t.customer_feedback, t.order_details)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_replayed_order_line_batch_appends_nothing(spark, data_root):
    from opsight.streaming.order_lines import _append_new_rows, read_order_lines

    raw = read_table(spark, os.path.join(data_root, "odd"), "order_details")
    target = os.path.join(fresh_dir(), "order_details")
    write = _append_new_rows(target)
    write(raw, 0)
    first = read_order_lines(spark, target).count()
    write(raw, 0)  # the same batch again, as after a crash before its commit
    assert read_order_lines(spark, target).count() == first == type_order_lines(raw).distinct().count()


def test_wait_alerts_survive_restarts_late_halves_and_repeats(spark):
    # Made-up timings and feedback; the complaint on order 1 comes a run after its timing.
    folder = fresh_dir()
    dirs = [os.path.join(folder, name) for name in ("timings", "feedback", "work")]

    def arrive(timings, feedback):
        om = "order_id long, order_type string, prep_time int, wait_time int, shift_id string"
        spark.createDataFrame(timings, om).write.mode("append").parquet(dirs[0])
        spark.createDataFrame(feedback, "order_id long, ratings int, complaint_type string").write.mode("append").parquet(dirs[1])
        return sorted(tuple(r) for r in live_wait_alerts(spark, *dirs).collect())

    assert arrive([(1, None, 5, 30, None), (2, None, 5, 20, "S1")], [(2, 1, "late"), (3, 1, " "), (1, 1, "")]) == []
    late = [(1, None, 30, "late"), (3, "S2", 21, " ")]
    assert arrive([(3, None, 5, 21, "S2"), (1, None, 9, 30, None)], [(1, 2, "late"), (1, 1, None)]) == late
    assert arrive([(3, None, 5, 21, "S2")], [(1, 5, "late")]) == late
