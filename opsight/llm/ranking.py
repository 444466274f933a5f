"""The best rows for each of many queries, kept while a task reads its rows and merged between tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST_COLUMNS = "query int, id long, score long"
_NONE = np.iinfo(np.int64).min


class Best:
    """The ``k`` best rows for each query: higher scores first, equal ones by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.full(queries, _NONE)
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take rows into account: ``scores`` and ``allowed`` hold a line per query and a column per row."""
        scores = np.where(allowed, scores, _NONE)
        least = self.least
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, place = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
        if not len(query):
            return
        query = np.append(self.query, query)
        ids, scores = np.append(self.id, ids[place]), np.append(self.score, scores[query[len(self.query) :], place])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.id, self.score = query[rank < self.k], ids[kept], scores[kept]
        last = query[rank == self.k - 1]
        self.least[last] = scores[order[rank == self.k - 1]]

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"query": self.query.astype(np.int32), "id": self.id, "score": self.score})


def ranked(found: DataFrame, queries: list[str], k: int) -> DataFrame:
    """The ``k`` best of what all tasks found for each query, with their ``rank`` from 1."""
    order = Window.partitionBy(*queries).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
