"""Physical plans: no Python in the hot path, ordered windows partitioned, checked broadcasts,
and results that do not depend on the shuffle partition count."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from opsight.jobs import layoffs as layoff_jobs
from opsight.jobs import restaurant as restaurant_jobs
from opsight.operators.joins import join_dimension
from opsight.plans import orders
from opsight.sources.schemas import TABLE_SCHEMAS
from opsight.sources.tables import Tables, read_table
from opsight.streaming.order_lines import _distinct_lines


def _jobs():
    for module in (restaurant_jobs, layoff_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__:
                yield name, fn


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_udfs_in_any_plan(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    for name, fn in _jobs():
        plan = plan_text(fn(spark, tables_dir))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert marker not in plan, f"{name} runs Python: {marker}"


@pytest.mark.parametrize("name", ["running_revenue", "moving_average_wait"])
def test_order_level_windows_are_partitioned_by_bucket(spark, data_root, name):
    plan = plan_text(getattr(restaurant_jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "_bucket" in plan
    assert "Exchange hashpartitioning(_bucket" in plan


def test_broadcast_only_below_the_row_bound(spark):
    fact = spark.range(0, 1000).withColumnRenamed("id", "k")
    dim = spark.range(0, 50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(join_dimension(fact, dim, "k", max_rows=100))
        assert "BroadcastHashJoin" not in plan_text(join_dimension(fact, dim, "k", max_rows=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize(
    "name",
    ["running_revenue", "moving_average_wait", "complaint_trend", "shift_scorecard_plan", "top_companies_per_year"],
)
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    from opsight.plans.windows import shift_scorecard
    from opsight.sources.tables import Tables

    tables_dir = os.path.join(data_root, "odd")
    if name == "shift_scorecard_plan":
        t = Tables(spark, tables_dir)
        def run():
            return shift_scorecard(t.staffing_metrics, t.operational_metrics, t.customer_feedback)
    else:
        fn = getattr(restaurant_jobs, name, None) or getattr(layoff_jobs, name)
        def run():
            return fn(spark, tables_dir)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(run().collect(), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]


def scans_grouped_before_a_shuffle(plan: str) -> list[str]:
    """Lines of grouping steps that stand between a table scan and the first shuffle above it."""
    found, pending = [], []
    for line in plan.splitlines():
        if "Exchange" in line:
            pending = []
        elif "Aggregate(" in line:
            pending.append(line)
        elif "FileScan" in line:
            found, pending = found + pending, []
    return found


def test_hours_are_counted_after_orders_are_dealt(spark, data_root):
    plan = plan_text(restaurant_jobs.hourly_order_profile(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == 2 and not scans_grouped_before_a_shuffle(plan)


def test_complaints_are_counted_after_orders_are_dealt(spark, data_root):
    plan = plan_text(restaurant_jobs.complaint_rate_by_item(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == 1 and not scans_grouped_before_a_shuffle(plan)


def test_arriving_lines_are_compared_after_they_are_dealt(spark, data_root):
    plan = plan_text(_distinct_lines(read_table(spark, os.path.join(data_root, "sf0.001"), "order_details")))
    assert plan.count("REPARTITION_BY_NUM") == 1 and not scans_grouped_before_a_shuffle(plan)


def test_order_facts_sum_lines_without_sorting_them(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    menu, shifts = (spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("menu_items", "staffing_metrics"))
    plan = plan_text(orders.order_facts(t.order_details, menu, t.operational_metrics, shifts, t.customer_feedback))
    assert plan.count("REPARTITION_BY_NUM") == 3 and not scans_grouped_before_a_shuffle(plan)
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "price" in line]
