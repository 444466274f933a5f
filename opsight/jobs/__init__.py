"""Analyses bound to a folder of Parquet tables: each job is ``job(spark, tables_dir)``.

``tables_dir`` holds ``menu_items``, ``order_details``, ``operational_metrics``,
``customer_feedback``, ``staffing_metrics`` and ``layoffs`` as
``<name>.parquet``. Jobs use each analysis's default parameters; call the
functions in ``opsight.plans`` directly to change them.
"""
