"""Vectorised work on many texts inside one task, and compact exchanges between tasks.

A task turns its texts into one array of 64-bit word hashes. What tasks exchange is
packed: one row holds all values of a task that belong to one bucket, as bytes, so a
shuffle moves few rows however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.sources.sinks import run_folder, write_table

# Stands for a missing id inside tasks, where a NULL would turn integers into floats.
NO_ID = -(2**63)
BLOCK_CHARS = 1_000_000
# Values that are hashed at a time: few enough to stay in a processor's cache.
SEGMENT = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers_of: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _powers_of or len(_powers_of[base]) < n:
        steps = np.full(max(n, SEGMENT + 1), base, np.uint64)
        steps[0] = 1
        _powers_of[base] = np.multiply.accumulate(steps)
    return _powers_of[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span; ``starts`` must ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = int(np.searchsorted(starts, starts[at] + SEGMENT, "right"))
        low, high = int(starts[at]), int(ends[at:stop].max())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * _powers(_BASE, high - low), out=sums[1:])
        first = starts[at:stop] - low
        out[at:stop] = (sums[ends[at:stop] - low] - sums[first]) * _powers(_BASE_INVERSE, high - low + 1)[first]
        at = stop
    return mix(out)


@dataclass
class Words:
    """The words of some texts: a hash and the last two bytes of each, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray
    tails: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[bytes], fold_case: bool = False) -> Words:
    """Words are runs of bytes other than ASCII white space; ``fold_case`` lowers A-Z."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    values = (_FOLDED if fold_case else _BYTE)[data]
    tails = data[ends - 1].astype(np.uint16) << 8 | np.where(ends - starts > 1, data[ends - 2], 0)
    return Words(span_hashes(values, starts, ends), np.searchsorted(starts, offsets), tails)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, by its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _powers(_BASE, width + 1)[k + 1]
    return mix(total)


def encoded(texts: Iterable[str]) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in texts]


def blocks(frame: pd.DataFrame, text: str = "text", size: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """Consecutive rows of ``frame`` in parts of about ``size`` characters, one row at least."""
    if len(frame):
        part = (frame[text].str.len().cumsum() // size).to_numpy()
        for _, rows in frame.groupby(part, sort=True):
            yield rows


def identified(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, neither NULL: a missing text is empty, a missing id ``NO_ID``."""
    return df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def original_id(column: str = "id") -> Column:
    """The id as it came, NULL again where it was missing."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def row_key(docs: DataFrame) -> str:
    """The name of the column that ``with_row_keys`` adds to ``docs``."""
    return unused_name(docs, "_row_key")


def with_row_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a unique ``row_key``, also where ids are missing or repeated.

    The keys ascend with the ids, rows without one last. Ids that are unique serve as keys
    themselves; otherwise the rows are numbered in a written table.
    """
    key = row_key(docs)
    ids = docs.select(F.col(id_col).cast("long").alias("id")).groupBy("id").count()
    if ids.where("id is null or count > 1").isEmpty():
        return docs.withColumn(key, F.col(id_col).cast("long"))
    rows = docs.orderBy(F.col(id_col).asc_nulls_last(), F.xxhash64(text_col))
    return written(rows.withColumn(key, F.monotonically_increasing_id()), "rows")


def bucket_count(spark: SparkSession) -> int:
    """Buckets for packed exchanges: the shuffle partitions that the session sets for its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_count(spark: SparkSession) -> int:
    """Chunks of documents that a task takes at a time, a few per shuffle partition."""
    return 4 * bucket_count(spark)


def chunk_of(column: str, chunks: int) -> Column:
    """The chunk that a row belongs to, by its id."""
    return F.pmod(F.xxhash64(column), F.lit(chunks)).cast("int")


def objects(values: Iterable) -> pd.Series:
    """A column of texts or bytes, of the right type even without values."""
    return pd.Series(list(values), dtype=object)


def packed(bucket: np.ndarray, count: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket in use, holding the bucket's values of each column as bytes."""
    order = np.argsort(bucket.astype(np.uint16 if count <= 1 << 16 else np.uint32), kind="stable")
    used, begin = np.unique(bucket[order], return_index=True)
    end = np.append(begin[1:], len(order))
    out: dict = {"bucket": used.astype(np.int32)}
    for name, values in columns.items():
        data, width = values[order].tobytes(), values.itemsize
        out[name] = objects(data[a * width : b * width] for a, b in zip(begin.tolist(), end.tolist()))
    return pd.DataFrame(out)


def unpacked(values: Iterable[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def lengths(values: Iterable[bytes], width: int = 8) -> np.ndarray:
    return np.array([len(v) // width for v in values], np.int64)


def bucket_of(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(count)).astype(np.int64)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the cluster's shared folder: cuts its lineage and outlives executors."""
    return write_table(df, run_folder(df.sparkSession, job))
