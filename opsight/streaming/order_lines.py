"""Continuous ingest of order-line files into the typed order-line table.

Each micro-batch is typed, de-duplicated within itself, and appended only
with rows the table does not hold yet. The table is partitioned by the
order month, so the check against it reads only the months present in the
batch. Because the table itself records what was
written, a replayed batch after a crash appends nothing twice, and the
streaming state stays empty however much data flows through.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsight.plans.sql_fragments import CLOCK_12H, US_DATE
from opsight.operators.joins import BROADCAST_MAX_ROWS, dealt, small_side
from opsight.sources.order_lines import type_order_lines
from opsight.sources.schemas import ORDER_DETAILS_RAW, ORDER_DETAILS_TYPED
from opsight.streaming.common import drain, file_stream

LINE_COLUMNS = [f.name for f in ORDER_DETAILS_TYPED.fields]
PARTITION = "order_month"
# The stored table: typed lines plus the month text they are partitioned by.
STORED = StructType(list(ORDER_DETAILS_TYPED.fields) + [StructField(PARTITION, StringType())])


def _month(date_col) -> F.Column:
    return F.date_format(date_col, "yyyy-MM")


def _distinct_lines(batch: DataFrame) -> DataFrame:
    """The typed lines of ``batch``, each once."""
    return dealt(type_order_lines(batch), "order_details_id").dropDuplicates(LINE_COLUMNS)


def _stored_lines(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The table as stored; None before the first write."""
    try:
        return spark.read.schema(STORED).parquet(target_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _in_months(stored: DataFrame, months: list[str | None]) -> DataFrame:
    """The stored rows of ``months``.

    The months of a micro-batch are bounded by the calendar; they are used as a
    partition filter that prunes the table scan.
    """
    known = [m for m in months if m is not None]
    keep = F.col(PARTITION).isin(known) if known else F.lit(False)
    if len(known) < len(months):
        keep = keep | F.col(PARTITION).isNull()
    return stored.where(keep)


def _not_held(fresh: DataFrame, held: DataFrame, lines: int) -> DataFrame:
    """Rows of ``fresh``, which has ``lines`` rows, that ``held`` lacks, NULLs equal to each other.

    The hashes of a small batch are broadcast, so the stored months are scanned where they lie
    and only their rows with such a hash are shuffled. A large batch would have to be shuffled
    for that, so it is compared with the stored months at once. All columns are compared
    either way, so equal hashes never drop a new row.
    """
    if lines <= BROADCAST_MAX_ROWS:
        row_hash = F.xxhash64(*LINE_COLUMNS).alias("_row_hash")
        held = held.select("*", row_hash).join(small_side(fresh.select(row_hash)), "_row_hash", "left_semi")
    same = [fresh[c].eqNullSafe(held[c]) for c in LINE_COLUMNS]
    return fresh.join(held, same, "left_anti")


def _append(lines: DataFrame, target_dir: str) -> None:
    # Rebalance by month so each batch writes a few files per month; AQE
    # splits a month that is too large for one task.
    rows = lines.withColumn(PARTITION, _month("order_date"))
    rows.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(target_dir)


def _append_new_rows(target_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _distinct_lines(batch)
        stored = _stored_lines(batch.sparkSession, target_dir)
        if stored is None:
            _append(fresh, target_dir)
            return
        fresh.persist()
        per_date = fresh.groupBy("order_date").count()
        lines = dict(per_date.groupBy(_month("order_date")).sum("count").collect())
        _append(_not_held(fresh, _in_months(stored, list(lines)), sum(lines.values())), target_dir)
        fresh.unpersist()

    return write


def start_order_line_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Start ingesting every file now in ``landing_dir`` (availableNow); returns the query."""
    lines = file_stream(spark, landing_dir, ORDER_DETAILS_RAW, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(_append_new_rows(target_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_order_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested typed order-line table, columns in their declared order."""
    return spark.read.schema(STORED).parquet(target_dir).select(*LINE_COLUMNS)


def ingest_order_line_files(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest all files in ``landing_dir`` into ``work_dir``/order_details and return the table.

    Running it again with the same ``work_dir`` resumes from the checkpoint:
    only files that arrived since are read.
    """
    target = os.path.join(work_dir, "order_details")
    query = start_order_line_ingest(
        spark, landing_dir, target, os.path.join(work_dir, "_checkpoint"), max_files_per_trigger
    )
    drain(query)
    return read_order_lines(spark, target)


# Reference statement (DuckDB): the distinct typed rows of the whole input.
ORDER_LINES_STREAM_INGEST_SQL = f"""
SELECT DISTINCT order_details_id, order_id, {US_DATE} AS order_date, {CLOCK_12H} AS order_time, item_id
FROM order_details
"""
