"""Comparing a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "menu_items",
    "staffing_metrics",
    "order_details",
    "operational_metrics",
    "customer_feedback",
    "layoffs",
]

SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return repr(value)
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows):
    return sorted((tuple(norm(v) for v in row) for row in rows), key=sort_key)


def reference(con: duckdb.DuckDBPyConnection, sql: str):
    rel = con.sql(sql)
    columns = rel.columns
    types = [str(t) for t in rel.types]
    return columns, types, rel.fetchall()


def assert_matches(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, order_by: list[str] | None = None):
    columns, types, expected = reference(con, sql)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    for (name, spark_type), duck_type in zip(df.dtypes, types):
        want = SPARK_TO_DUCKDB.get(spark_type, spark_type.upper())
        assert want == duck_type, f"{name}: spark {spark_type} vs duckdb {duck_type}"
    actual = df.collect()
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    assert normalized(actual) == normalized(expected)
    if order_by:
        idx = [columns.index(c) for c in order_by]
        got = [tuple(norm(r[i]) for i in idx) for r in actual]
        want_order = [tuple(norm(r[i]) for i in idx) for r in expected]
        assert got == want_order, f"order by {order_by} differs"
