"""Connected components of similar items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opsight.operators.graphs import connected_groups


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with its ``component``, the smallest node that it is linked to."""
    return connected_groups(edges).withColumnRenamed("first_node", "component")
