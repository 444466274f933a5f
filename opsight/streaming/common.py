"""Shared pieces of the streaming jobs: file sources, draining and versioned outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
_RECORD = StructType([StructField(BATCH_COLUMN, LongType()), StructField(ATTEMPT_COLUMN, StringType())])


def file_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``landing_dir`` as a stream, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write the result of one micro-batch under ``out_dir`` and then record it as complete.

    Every attempt writes its own folder, so nothing is overwritten or removed. Readers
    take only recorded attempts, so one that a crash left unfinished is never read. A
    replayed batch writes the same rows again; any one of its recorded attempts will do.
    """
    attempt = uuid.uuid4().hex
    batch.write.parquet(_attempt_path(out_dir, batch_id, attempt))
    record = batch.sparkSession.range(1).select(
        F.lit(batch_id).cast("long").alias(BATCH_COLUMN), F.lit(attempt).alias(ATTEMPT_COLUMN)
    )
    record.write.mode("append").parquet(_records_path(out_dir))


def _attempt_path(out_dir: str, batch_id: int, attempt: str) -> str:
    return os.path.join(out_dir, "rows", f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={attempt}")


def _records_path(out_dir: str) -> str:
    return os.path.join(out_dir, "complete")


def _complete_attempts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One recorded attempt of each batch, or None before the first."""
    try:
        records = spark.read.schema(_RECORD).parquet(_records_path(out_dir))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return records.groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))


def read_latest_batch(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The rows of the newest complete batch under ``out_dir``; empty if there is none yet."""
    attempts = _complete_attempts(spark, out_dir)
    newest = attempts.orderBy(F.desc(BATCH_COLUMN)).first() if attempts else None
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_attempt_path(out_dir, *newest))


def read_all_batches(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The rows of every complete batch under ``out_dir``, each batch once."""
    attempts = _complete_attempts(spark, out_dir)
    if attempts is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, *_RECORD.fields])).parquet(os.path.join(out_dir, "rows"))
    return rows.join(attempts, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").select(schema.names)
