"""Per-date reports kept current as rows stream in, late rows included.

The state of each aggregation is one row per order date (bounded by the
calendar, whatever the volume), kept in the checkpointed state store. Each
micro-batch emits the complete per-date table, which is written as a new
snapshot; readers take the newest one. A late row therefore updates its own
date, and every running total computed from the snapshot moves with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsight.streaming.common import drain, read_latest_batch, write_batch


def start_snapshot_query(per_date: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run a streaming aggregation over all available input, writing complete snapshots."""
    return (
        per_date.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_snapshot_report(spark: SparkSession, per_date: DataFrame, work_dir: str) -> DataFrame:
    """Drain the stream into snapshots under ``work_dir`` and return the newest snapshot."""
    out_dir = os.path.join(work_dir, "snapshots")
    drain(start_snapshot_query(per_date, out_dir, os.path.join(work_dir, "_checkpoint")))
    return read_latest_batch(spark, out_dir, per_date.schema)
