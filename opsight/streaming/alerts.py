"""Alerts for orders that waited long and drew a complaint, raised while both tables stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsight.operators.joins import real_text
from opsight.plans.sql_fragments import REAL_COMPLAINT
from opsight.sources.schemas import CUSTOMER_FEEDBACK, OPERATIONAL_METRICS
from opsight.streaming.common import drain, file_stream, read_all_batches, write_batch

LONG_WAIT = 20
_FIELDS = {f.name: f for f in [*OPERATIONAL_METRICS.fields, *CUSTOMER_FEEDBACK.fields]}
ALERT = StructType([_FIELDS[c] for c in ("order_id", "shift_id", "wait_time", "complaint_type")])


def wait_alerts(timings: DataFrame, feedback: DataFrame, long_wait: int = LONG_WAIT) -> DataFrame:
    """Each distinct pair of a wait above ``long_wait`` and a real complaint of one order.

    Works on tables and on streams. A stream keeps every long wait and complaint as state, once
    each, since the other half of a pair may come at any later time; all other rows leave nothing.
    """
    slow = timings.where(f"wait_time > {long_wait}").select("order_id", "shift_id", "wait_time")
    complaints = feedback.where(real_text("complaint_type")).select("order_id", "complaint_type")
    return slow.dropDuplicates().join(complaints.dropDuplicates(), "order_id").select(ALERT.names)


def live_wait_alerts(
    spark: SparkSession, timings_dir: str, feedback_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain timing and feedback files; return all alerts raised so far.

    Each micro-batch writes the alerts that it completes, so readers of ``work_dir``/alerts see
    them while the streams run. Running it again with the same ``work_dir`` resumes from the
    checkpoint and raises no alert twice.
    """
    out_dir = os.path.join(work_dir, "alerts")
    timings = file_stream(spark, timings_dir, OPERATIONAL_METRICS, max_files_per_trigger)
    feedback = file_stream(spark, feedback_dir, CUSTOMER_FEEDBACK, max_files_per_trigger)
    query = (
        wait_alerts(timings, feedback)
        .writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", os.path.join(work_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return read_all_batches(spark, out_dir, ALERT)


# Reference statement (DuckDB), over the whole tables as views.
LIVE_WAIT_ALERTS_SQL = f"""
SELECT DISTINCT om.order_id, om.shift_id, om.wait_time, cf.complaint_type
FROM operational_metrics om JOIN customer_feedback cf ON om.order_id = cf.order_id
WHERE om.wait_time > {LONG_WAIT} AND {REAL_COMPLAINT}
"""
