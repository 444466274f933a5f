"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Scores are exact inner products of whole numbers. Several rows are packed into separate fields
of one wide number, so one multiplication scores them all for a component of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import NO_ID, original_id, written
from opsight.llm.ranking import BEST_COLUMNS, Best, ranked

# A component x becomes floor(SCALE * x).
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Scores of negatives in percent of the positive's.
PERCENT = (30, 90)
# Components of anchors that all tasks hold at a time, and scores that a task computes at a time.
ANCHOR_VALUES = 1 << 20
SCORES = 1 << 21
# Whole numbers up to this many bits are exact as doubles.
EXACT_BITS = 53


def whole(vectors: pd.Series) -> np.ndarray:
    """Components as whole numbers, one line per vector; as Python's own where doubles are not exact."""
    scaled = np.floor(SCALE * np.stack(vectors.to_numpy()).astype(float))
    if np.abs(scaled).max(initial=0) < 2**EXACT_BITS:
        return scaled
    return np.array([[int(v) for v in line] for line in scaled], object)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` and ``rows``; beyond 62 bits they stay at the limit.

    A bias makes all components positive, so the sums of neighbouring fields never mix.
    """
    lift_a, lift_r = -min(anchors.min(), 0), -min(rows.min(), 0)
    a, r = anchors + lift_a, rows + lift_r
    width = max(1, (int(a.max()) * int(r.max()) * a.shape[1]).bit_length())
    fields = EXACT_BITS // width
    if not fields:
        exact = np.array([[int(v) for v in line] for line in anchors], object) @ np.array([[int(v) for v in line] for line in rows], object).T
        return np.clip(exact, -(2**62), 2**62).astype(np.int64)
    lines = math.ceil(len(r) / fields)
    padded = np.zeros((lines * fields, r.shape[1]))
    padded[: len(r)] = r
    wide = sum(padded[f * lines : (f + 1) * lines] * 2.0 ** (width * f) for f in range(fields))
    products = (a.astype(float) @ wide.T).astype(np.int64)
    fields_of = [products >> (width * f) & ((1 << width) - 1) for f in range(fields)]
    sums = np.concatenate(fields_of, axis=1)[:, : len(r)]
    return sums - (lift_a * r.sum(1)).astype(np.int64) - (lift_r * anchors.sum(1)).astype(np.int64)[:, None]


def _scored(frames: Iterator[pd.DataFrame], anchors: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows in small parts, each with its scores for all anchors."""
    step = max(1, SCORES // len(anchors))
    for frame in frames:
        for start in range(0, len(frame), step):
            part = frame.iloc[start : start + step]
            yield part, packed_products(anchors, whole(part["vector"]))


def _positives(rows: DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other rows with the label of each anchor; ``query`` is the anchor's line."""
    vectors, ids, labels = whole(anchors["vector"]), anchors["id"].to_numpy()[:, None], anchors["label"].to_numpy()[:, None]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(ids), k)
        for part, scores in _scored(frames, vectors):
            best.offer(scores, part["id"].to_numpy(), (part["label"].to_numpy() == labels) & (part["id"].to_numpy() != ids))
        yield best.frame()

    return ranked(rows.mapInPandas(search, BEST_COLUMNS), ["query"], k).toPandas()


def _negatives(rows: DataFrame, anchors: pd.DataFrame, positives: pd.DataFrame, k: int, percent: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of other labels within ``percent`` of each positive's score."""
    vectors, labels = whole(anchors["vector"]), anchors["label"].to_numpy()[:, None]
    bounds = [(-(-percent[0] * p // 100), percent[1] * p // 100) for p in positives["score"].tolist()]
    low, high = np.array(bounds, np.int64).reshape(-1, 2).T[:, :, None]
    of_rank = [np.flatnonzero(positives["rank"] == rank) for rank in range(1, positives["rank"].max() + 1)]
    anchor_of = positives["query"].to_numpy()

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(len(pairs), k) for pairs in of_rank]
        for part, scores in _scored(frames, vectors):
            other = part["label"].to_numpy() != labels
            for pairs, found in zip(of_rank, best):
                own = scores[anchor_of[pairs]]
                found.offer(own, part["id"].to_numpy(), other[anchor_of[pairs]] & (own >= low[pairs]) & (own <= high[pairs]))
        for pairs, found in zip(of_rank, best):
            yield found.frame().assign(query=pairs[found.query].astype(np.int32))

    return ranked(rows.mapInPandas(search, BEST_COLUMNS), ["query"], k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = PERCENT,
) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    ``anchors`` selects the rows that search; all rows are searched. Positives are the best other
    rows of the anchor's label, negatives rows of another label whose score lies within ``percent``
    of the positive's. Equal scores rank by smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; anchors without
    positives, and positives without negatives, have no rows.

    Labels are whole numbers. Rows without a label or vector, and those with a missing or
    non-finite component, take no part; vectors meet only those of their length. Repeated rows
    count each, but rows with an anchor's id are never its positives. A missing id counts as smallest.
    Scores are exact up to 2 to the power of 62 and stay there beyond it.

    Tasks read all rows once for the positives and once for the negatives of a slice of
    anchors. A slice has a fixed size, so what tasks hold does not grow with the table.
    """
    sound = "label IS NOT NULL AND size(vector) > 0 AND forall(vector, v -> v IS NOT NULL AND abs(v) < double('infinity'))"
    rows = vectors.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where(sound)
    found = None
    sizes = rows.where("anchor").groupBy(F.size("vector").alias("size")).count().collect()
    for size, count in sorted(map(tuple, sizes)):
        same_size = rows.where(F.size("vector") == size).select("id", "label", "vector")
        slices = math.ceil(size * count / ANCHOR_VALUES)
        for number in range(slices):
            drawn = rows.where(f"anchor AND size(vector) = {size} AND pmod(xxhash64(id), {slices}) = {number}")
            slice_of = drawn.select("id", "label", "vector").toPandas()
            if not len(slice_of):
                continue
            pairs = _positives(same_size, slice_of, positives)
            if not len(pairs):
                continue
            named = pairs.assign(query=np.arange(len(pairs)), anchor_id=slice_of["id"].to_numpy()[pairs["query"]])
            named = named.rename(columns={"id": "positive_id", "score": "positive_score"}).drop(columns="rank")
            best = _negatives(same_size, slice_of, pairs, negatives, percent)
            joined = written(best.join(F.broadcast(vectors.sparkSession.createDataFrame(named)), "query"), "hard_negatives")
            found = joined if found is None else found.unionByName(joined)
    if found is None:
        schema = f"{BEST_COLUMNS}, rank int, anchor_id long, positive_id long, positive_score long"
        found = vectors.sparkSession.createDataFrame([], schema)
    return found.select(
        original_id("anchor_id").alias("anchor_id"), original_id("positive_id").alias("positive_id"), "rank",
        original_id("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
