"""opsight: restaurant-operations and layoff analytics on Spark DataFrames.

Layers:

* ``opsight.sources``   declared schemas, table readers, CSV ingest and table writers.
* ``opsight.functions`` column expressions: raw date/time parsing, exact half-up
  rounding of ratios, deterministic shift-code draws.
* ``opsight.operators`` reusable DataFrame operators: data-quality checks, unmatched
  rows, baselines, grouped summaries, ranking, distributed running totals and
  moving averages.
* ``opsight.plans``     the analyses, as functions from DataFrames to a DataFrame.
* ``opsight.jobs``      the same analyses bound to a folder of Parquet tables, as
  functions of ``(spark, tables_dir)``.
* ``opsight.streaming`` Structured Streaming versions of the ingest and the
  incremental per-date reports.
"""

__version__ = "0.1.0"
