"""Daily and cumulative real complaints, kept current as feedback streams in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from opsight.plans.windows import COMPLAINT_TREND_SQL, complaints_per_order, complaints_per_order_date
from opsight.sources.schemas import CUSTOMER_FEEDBACK
from opsight.streaming.common import drain, file_stream, read_all_batches, write_batch

PER_ORDER = StructType([StructField("order_id", LongType()), StructField("_n", LongType())])


def store_complaints(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Keep the real complaints per order of one micro-batch."""
    write_batch(complaints_per_order(batch), out_dir, batch_id)


def stored_trend(spark: SparkSession, out_dir: str, od: DataFrame) -> DataFrame:
    """Daily and cumulative complaints over all stored batches, by the order dates known now."""
    return complaints_per_order_date(read_all_batches(spark, out_dir, PER_ORDER), od)


def complaint_trend_stream(
    spark: SparkSession,
    landing_dir: str,
    od: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain feedback files from ``landing_dir``; return daily and cumulative complaints.

    Each micro-batch stores its complaints per order and reads nothing else. The order
    dates are joined once, when the stream is drained, so a complaint also counts if the
    lines of its order arrive after it. Rerunning with the same ``work_dir`` resumes from
    the checkpoint and adds only the files that arrived since, late feedback included.
    """
    out_dir = os.path.join(work_dir, "complaints")
    feedback = file_stream(spark, landing_dir, CUSTOMER_FEEDBACK, max_files_per_trigger)
    query = (
        feedback.writeStream.foreachBatch(lambda batch, batch_id: store_complaints(batch, out_dir, batch_id))
        .option("checkpointLocation", os.path.join(work_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return stored_trend(spark, out_dir, od)


# Reference statement (DuckDB): the batch complaint trend over the whole feedback table.
COMPLAINT_TREND_STREAM_SQL = COMPLAINT_TREND_SQL
