"""Near-duplicate embeddings, all of them, found in cells around pivot vectors.

Each vector belongs to the cell of its nearest pivot. It meets all cells but those that an
angle bound shows to hold nothing close enough. Within cells, a few rotated components and the
length of the rest bound the cosine from above; pairs that can reach the threshold are computed
in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import NO_ID, objects, original_id, written
from opsight.llm.components import components

COSINE = 0.95
# A cell holds about this many vectors, or CELL_GROWTH times the root of their number if that is more.
CELL = 1000
CELL_GROWTH = 20
# Rotated components that bound a cosine.
LEADING = 24
# Cosines that are computed at a time.
PRODUCTS = 1 << 20
# More than the rounding errors of bounds in single precision.
SLACK = 1e-5


@lru_cache(maxsize=64)
def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    return np.linalg.qr(np.random.default_rng(0).standard_normal((size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` in double precision, scaled to length 1."""
    x = vectors.astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of unit vectors with at least this ``cosine``, in double precision."""

    def bounding(vectors: np.ndarray) -> np.ndarray:
        some = vectors @ rotation(vectors.shape[1])[:, :LEADING]
        rest = np.sqrt((1 - np.einsum("ij,ij->i", some, some)).clip(0))
        return np.column_stack([some, rest]).astype(np.float32)

    left, right = bounding(x), bounding(y).T
    step, found = max(1, PRODUCTS // max(1, len(y))), [np.zeros((2, 0), int)]
    for start in range(0, len(x), step):
        at = np.flatnonzero(left[start : start + step] @ right >= cosine - SLACK)
        a, b = at // len(y) + start, at % len(y)
        for k in range(0, len(a), 50_000):
            i, j = a[k : k + 50_000], b[k : k + 50_000]
            near = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
            found.append(np.stack([i[near], j[near]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def cells(x: np.ndarray, pivots: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each unit vector, and which cells can hold a vector with this ``cosine`` to it.

    The vectors of another cell lie beyond the plane halfway between both pivots. That cell is
    out of reach if the angle to the plane is larger than the one that ``cosine`` allows.
    """
    near = x @ pivots.T
    own = near.argmax(1)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    reach = math.sqrt(max(0.0, 1 - cosine**2)) if cosine > 0 else 1.0
    return own, near.max(1)[:, None] - near <= reach * apart[own] + SLACK


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Each vector with ``n_links``, ``component_id`` and ``kept`` (whether it has the smallest id).

    Links join all vectors of equal length with at least the given ``cosine``, and no others.
    Vectors that are missing, zero or hold missing or non-finite components link with nothing.
    Rows that share an id count as one vector, rows without an id likewise. An empty table
    gives an empty one.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind, stored = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    rows = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(vector_col).cast(stored).alias("vector"))
    sound = F.expr("size(vector) > 0 and forall(vector, v -> v is not null and abs(v) < double('infinity')) and exists(vector, v -> v != 0)")
    usable = rows.where(sound)
    total = rows.count()
    wanted = math.ceil(total / max(CELL, CELL_GROWTH * math.sqrt(total)))
    drawn: dict[int, list] = {}
    for row in usable.orderBy(F.xxhash64("id"), "id").limit(max(1, wanted)).collect():
        drawn.setdefault(len(row.vector), []).append(row.vector)
    pivots = {size: unit(np.array(some)) for size, some in drawn.items()}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].str.len()):
                x = np.stack(part["vector"].to_numpy()).astype(kind)
                own, near = cells(unit(x), pivots.get(size, np.eye(1, size)), cosine)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "size": size, "cell": own,
                    "near": objects(np.flatnonzero(n) for n in near), "vector": objects(v.tobytes() for v in x),
                })

    dealt = written(usable.mapInPandas(deal, "id long, size int, cell int, near array<int>, vector binary"), "embeddings")
    # Large cells are cut into slices, so that what a task compares stays small.
    most = 2 * max(CELL, math.ceil(CELL_GROWTH * math.sqrt(total)))
    slices = dealt.groupBy("size", "cell").agg(F.ceil(F.count("*") / most).cast("int").alias("slices"))
    slices = F.broadcast(written(slices, "embeddings"))
    slice_number = F.shiftleft(F.col("cell").cast("long"), 32)
    placed = dealt.join(slices, ["size", "cell"]).withColumn("own", slice_number + F.pmod(F.xxhash64("id"), "slices"))
    placed = placed.select("id", "size", "vector", "own", F.explode("near").alias("cell")).join(slices, ["size", "cell"])
    placed = placed.withColumn("other", F.explode(F.sequence(slice_number, slice_number + F.col("slices") - 1)))
    placed = placed.select("id", "size", "vector", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = frame["low"].iloc[0], frame["high"].iloc[0]
        frame = frame.drop_duplicates(["id", "own"])
        sides = [frame[frame["own"] == side] for side in (low, high)]
        if not all(map(len, sides)):
            return pd.DataFrame(columns=["id", "n", "other"], dtype="int64")
        x, y = (unit(np.frombuffer(b"".join(side["vector"]), kind).reshape(len(side), -1)) for side in sides)
        a, b = near_pairs(x, y, cosine)
        first, second = sides[0]["id"].to_numpy()[a], sides[1]["id"].to_numpy()[b]
        fresh = first < second if low == high else first != second
        first, second = first[fresh], second[fresh]
        linked, times = np.unique(np.append(first, second), return_counts=True)
        links = pd.DataFrame({"id": linked, "n": times, "other": linked})
        return pd.concat([links, _forest(first, second)]).astype("int64")

    found = written(placed.groupBy("size", "low", "high").applyInPandas(compare, "id long, n long, other long"), "embeddings")
    groups = components(found.select(F.col("other").alias("a"), F.col("id").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    return (
        rows.select("id")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("first", F.coalesce("component", "id"))
        .select(original_id().alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), original_id("first").alias("component_id"), F.expr("id = first").alias("kept"))
    )


def _forest(first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    """One edge from each vector to the smallest that these pairs connect it with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(first.tolist(), second.tolist()):
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    pairs = [(x, 0, root(x)) for x in list(parent) if root(x) != x]
    return pd.DataFrame(pairs, columns=["id", "n", "other"])
