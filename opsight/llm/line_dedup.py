"""Removal of lines that resemble an earlier line of the corpus.

A line's shingles are ordered by how rare they are in the corpus. Lines meet through the
first few of them; their lengths and the places of what they share rule out most of the
rest, and the exact Jaccard similarity decides.
"""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsight.llm.blocks import identified, objects, original_id, unused_name, written
from opsight.llm.shingles import (
    PERCENT,
    candidate_edges,
    clusters,
    confirmed,
    frequency_classes,
    item_texts,
    narrowed,
    prefix_signatures,
    rarity,
    tiled_links,
)
from opsight.sources.sinks import PassingTables


def repeated_lines(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``id`` and ``line`` of the lines that are similar to an earlier one.

    ``rows`` has ``id`` and ``text``. Earlier means a smaller id, or further up in the same text.
    """
    counts = rarity(rows, by_line=True)
    passing = PassingTables(rows.sparkSession, "lines")
    edges = candidate_edges(rows, True, partial(prefix_signatures, percent=percent), frequency_classes(counts), percent)
    edges = passing.write(narrowed(passing.write(edges), rows, True, percent))
    texts = passing.write(item_texts(rows, edges, by_line=True))
    later = edges.where("equal").select("b").union(confirmed(edges.where("first and not equal"), texts, percent).select("b"))
    later = passing.write(later.distinct())
    # A line needs one similar earlier line only, so the other pairs matter for the rest alone.
    rest = edges.where("likely and not first and not equal").join(later, "b", "left_anti")
    later = later.union(confirmed(rest, texts, percent).select("b"))
    direct = passing.write(later.select(F.col("b").alias("node")).distinct())
    members = clusters(edges).join(direct.withColumn("found", F.lit(True)), "node", "left")
    members = members.select("node", "cluster", F.col("node").alias("part"), F.expr("found is null and node != cluster").alias("open"))
    rest = tiled_links(members, texts, earlier_only=True, percent=percent).select(F.col("b").alias("node"))
    found = written(direct.union(rest).distinct().select("node.id", "node.line"), "lines")
    passing.remove()
    return found


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long").add("n_removed", "long"))
def _lines_left(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    out, before, removed = [], [], []
    for text, drop in zip(texts, gone):
        lines = text.split("\n")
        drop = set() if drop is None else set(drop)
        stay = [line for k, line in enumerate(lines) if k not in drop]
        out.append("\n".join(stay))
        before.append(len(lines))
        removed.append(len(lines) - len(stay))
    return pd.DataFrame({"text": objects(out), "n_lines": before, "n_removed": removed})


def with_lines_left(docs: DataFrame, id_col: str, text_col: str, name: str, percent: int = PERCENT) -> DataFrame:
    """``docs`` with a column ``name``: the ``text`` without repeated lines, ``n_lines`` and ``n_removed``.

    No id may be missing. Texts are shuffled once, with all else that ``docs`` holds.
    """
    gone = repeated_lines(identified(docs, id_col, text_col), percent).groupBy("id").agg(F.collect_set("line").alias("gone"))
    lines = unused_name(docs, "_gone")
    rows = docs.join(gone.select(F.col("id").alias(id_col), F.col("gone").alias(lines)), id_col, "left")
    return rows.withColumn(name, _lines_left(F.coalesce(text_col, F.lit("")), lines)).drop(lines)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Texts without the lines that are similar to an earlier line of any document.

    Lines end at a line feed. They are compared by their distinct runs of five words, in
    lower case for A to Z, and match at a Jaccard similarity of ``percent`` / 100 or more. A
    line of one to four words matches only the same words. Lines without words always stay.
    Returns the id, ``text``, ``n_lines`` and ``n_removed``, a row for every document, even
    if no line is left.

    A missing text is empty. Rows that share an id, or have none, count as copies of one
    document: the same line in the same place stays in each. An empty table gives an empty
    one. Other columns are ignored.
    """
    rows = identified(docs, id_col, text_col)
    result = with_lines_left(rows, "id", "text", "left", percent)
    return result.select(original_id().alias(id_col), "left.text", "left.n_lines", "left.n_removed")
