"""Groups of documents with similar word sequences, by a join that treats sets by size.

Small sets offer every pair of their rarest shingles, so that hardly any unrelated sets
meet. Large sets, which have too many such pairs, are looked up by single shingles. The
size at which one becomes cheaper than the other follows from the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import NO_ID, blocks, encoded, identified, mix, original_id, row_key, split_words, with_row_keys, written
from opsight.llm.components import components
from opsight.llm.shingles import (
    PERCENT,
    candidate_edges,
    clusters,
    confirmed,
    frequency_classes,
    item_texts,
    narrowed,
    prefix_length,
    rarity,
    shingle_sets,
    tiled_links,
)
from opsight.operators.joins import small_side
from opsight.sources.sinks import PassingTables


def subset_boundary(counts: np.ndarray, percent: int = PERCENT) -> int:
    """The largest set for which pairs of rare shingles cost no more than single ones.

    With a prefix of p shingles there are p * (p + 1) / 2 pairs. Single shingles cost p
    values and as many list entries as a rare shingle has in other sets. That length is
    taken from the counters of the rarest shingles, less what chance adds to each.
    """
    counts = np.sort(counts[counts > 0]).astype(float)
    if not len(counts):
        return 1
    rare = counts[: int(np.searchsorted(np.cumsum(counts), counts.sum() * (100 - percent) / 100)) + 1]
    length = max(0.0, (rare**2).sum() / rare.sum() - np.median(counts))
    size = np.arange(1, 1000)
    return int(size[prefix_length(size, percent) <= 2 * length + 1].max())


def sized_signatures(boundary: int, percent: int = PERCENT):
    """Signatures of sets: pairs of rare shingles up to ``boundary``, single ones above it.

    Sets just below the boundary offer both, as they can be similar to sets above it.
    """

    def signatures(found: np.ndarray, item: np.ndarray, place: np.ndarray, size: np.ndarray):
        prefix, own = prefix_length(size, percent)[item], size[item]
        single = np.flatnonzero((place < prefix) & ((own * 100 > boundary * percent) | (own == 1)))
        values, at = [found[single]], [single]
        light = (own <= boundary) & (own > 1) & (place <= prefix)
        for step in range(1, int(prefix[light].max(initial=0)) + 1):
            first = np.flatnonzero(light[:-step] & light[step:] & (item[:-step] == item[step:]))
            values.append(mix(found[first] * np.uint64(3) + found[first + step]))
            at.append(first)
        return np.concatenate(values), np.concatenate(at)

    return signatures


def _as_links(groups: DataFrame) -> DataFrame:
    """One link from each node to the first of its group."""
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b"))


def document_groups(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``id`` of every document that is similar to another, and the ``first`` id of its group.

    ``rows`` has ``id`` and ``text``. The result is a written table.
    """
    counts = rarity(rows, by_line=False)
    signatures = sized_signatures(subset_boundary(counts, percent), percent)
    passing = PassingTables(rows.sparkSession, "similar")
    edges = passing.write(candidate_edges(rows, False, signatures, frequency_classes(counts), percent))
    edges = passing.write(narrowed(edges, rows, False, percent))
    texts = passing.write(item_texts(rows, edges, by_line=False))
    links = edges.where("equal").select("a", "b").union(confirmed(edges.where("first and not equal"), texts, percent))
    groups = components(links)
    # Of the other pairs only those between two groups can change anything.
    rest = edges.where("likely and not first and not equal").select("a", "b")
    for end in ("a", "b"):
        group = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        rest = rest.join(group, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    more = passing.write(confirmed(rest.where("group_a != group_b"), texts, percent))
    if not more.isEmpty():
        groups = components(_as_links(groups).union(more))

    # Items of large signature groups that no link ties to most of their cluster are compared with all of it.
    parts = clusters(edges).join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    sizes = parts.groupBy("cluster", "part").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.count("*").alias("parts"))
    members = parts.join(largest.where("parts > 1"), "cluster").withColumn("open", F.expr("part != largest"))
    members = passing.write(members.select("node", "cluster", "part", "open"))
    if not members.isEmpty():
        more = tiled_links(members, texts, earlier_only=False, percent=percent)
        groups = components(_as_links(groups).union(more))

    groups = written(groups.select(F.col("node.id").alias("id"), F.col("component.id").alias("first")), "similar")
    passing.remove()
    return groups



def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Each document with its number of distinct five-word shingles and its group of similar ones.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, exactly. Words are separated by ASCII white space; A to Z are lowered.
    Returns the id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A text of one to four words is one shingle. A missing text, or one without words, has
    none and links with nothing. Rows that share an id share a group. Rows without an id count
    as one document; it never names its group and has no group id if alone. An empty table
    gives an empty one.
    Other columns are ignored.
    """
    rows = identified(docs, id_col, text_col)
    groups = document_groups(rows, percent)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                _, item = shingle_sets(split_words(encoded(part["text"]), fold_case=True))
                yield pd.DataFrame({"id": part["id"], "n_shingles": np.bincount(item, minlength=len(part))})

    # A missing id sorts first but names no group: the smallest other one does.
    unnamed = F.col("first") == NO_ID
    name = groups.where(unnamed & (F.col("id") != NO_ID)).agg(F.min("id")).first()[0]
    groups = groups.withColumn("first", F.when(unnamed, F.lit(name).cast("long")).otherwise(F.col("first")))
    return (
        rows.mapInPandas(count, "id long, n_shingles long")
        .join(groups, "id", "left")
        .select(original_id().alias(id_col), "n_shingles", F.nullif(F.coalesce("first", "id"), F.lit(NO_ID)).alias("component_id"))
    )


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only one row of each group of similar ones: that of smallest id.

    A row without an id stays only if none of its group has one.
    """
    key, rows = row_key(docs), with_row_keys(docs, id_col, text_col)
    later = document_groups(identified(rows, key, text_col)).where("first < id").select(F.col("id").alias(key))
    return rows.join(small_side(later), key, "left_anti").select(docs.columns)
