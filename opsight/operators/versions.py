"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that ``after`` holds more or less often than ``before``, with the difference.

    Both have the same columns; rows are equal if all of them are, NULLs included. Adds
    ``change`` ('added' or 'removed') and ``copies``, the number of rows more or less. Taking the
    removed rows out of ``before`` and adding the others gives exactly ``after``.

    Each row counts 1 or -1 and one grouping adds these up, so repeated rows need no numbering
    and no join.
    """
    counted = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    totals = counted.groupBy(*before.columns).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")
    return totals.select(
        *before.columns,
        F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"),
        F.abs("_copies").alias("copies"),
    )
