"""Writing tables: report tables, new table versions and per-run output folders.

Outputs live under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. A machine-local folder would lose data when an
executor goes away, so none is ever picked here.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Frees the files of a query's shuffles when it ends, not when the session next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# What a Python worker gets at a time. It holds several copies of it, and keeps the memory for later tasks.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """``values`` hold in the session for the queries that run inside, then what held before."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors can reach")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_dir(spark), "opsight", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back with its schema.

    The shuffles behind the table are freed at once, so that a job of many steps needs disk for one.
    Python steps behind it get a few MB at a time.
    """
    with settings(df.sparkSession, {FREE_SHUFFLES: "true", **SMALL_BATCHES}):
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_path(table_root: str) -> str:
    """Path of a new, never-used version folder under ``table_root``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(table_root, f"version={stamp}-{uuid.uuid4().hex[:12]}")


def write_table_version(df: DataFrame, table_root: str) -> DataFrame:
    """Persist ``df`` as a new version of the table at ``table_root`` and read it back.

    Earlier versions are separate folders and are never touched, so readers of
    the previous version keep seeing it unchanged.
    """
    return write_table(df, new_version_path(table_root))


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class PassingTables:
    """Intermediate tables of one job under the shared folder, removed once its result is written.

    Only folders that this object wrote are ever removed. If the job fails they stay.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = run_folder(spark, job)
        self._paths: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        self._paths.append(os.path.join(self._folder, f"table-{len(self._paths)}"))
        return write_table(df, self._paths[-1])

    def remove(self) -> None:
        """Remove all tables written so far. What still reads them would fail."""
        for path in self._paths:
            _remove(self._spark, path)


class ReplacedTable:
    """A table under the shared folder that each pass of an iterative job writes anew.

    The version before is removed once the next one is complete, so that a job of many passes
    needs room for two versions. Only folders that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = run_folder(spark, job)
        self._versions = 0

    def _path(self, version: int) -> str:
        return os.path.join(self._folder, f"pass-{version}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version from ``df``, which may read the current one, and return it read back."""
        self._versions += 1
        table = write_table(df, self._path(self._versions))
        if self._versions > 1:
            _remove(self._spark, self._path(self._versions - 1))
        return table
