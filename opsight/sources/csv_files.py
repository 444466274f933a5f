"""Reading and writing CSV text with a header and a declared schema.

``NULL`` (the word) marks a missing value. An empty text field, quoted or not, is an
empty string. Leading and trailing spaces and line breaks inside quotes are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsight.sources.schemas import MENU_ITEMS, STAFFING_METRICS

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files at ``path`` with ``schema``.

    A header with other names or another order fails the read, and so do rows with too many
    or too few fields and values that their column's type cannot hold.
    """
    text = StructType([StructField(field.name, StringType()) for field in schema])
    options = CSV_OPTIONS | {"nullValue": "", "emptyValue": "", "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    rows = spark.read.schema(text).options(**options).csv(path)

    def typed(field: StructField):
        value = F.coalesce(F.col(field.name), F.lit(""))
        missing = value == "NULL" if field.dataType == StringType() else value.isin("NULL", "")
        return F.when(~missing, value).cast(field.dataType).alias(field.name)

    return rows.select(*[typed(field) for field in schema])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV text with a header in the same dialect ``read_csv`` expects."""
    df.write.options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_menu_csv(spark: SparkSession, path: str) -> DataFrame:
    """Menu CSV files to the typed menu table; prices as exact decimal(10,2)."""
    return read_csv(spark, path, MENU_ITEMS)


def read_staffing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Shift CSV files to the typed staffing table."""
    return read_csv(spark, path, STAFFING_METRICS)
