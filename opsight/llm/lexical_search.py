"""Ranked lexical search for many queries at once, sharing the work on terms that they have in common.

Terms found in the same queries are added up first. Each query then lists its groups of terms,
the most shared first, and queries that begin alike follow the same path: what a document
scores along it is computed once and continued by each of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import encoded, identified, objects, original_id, written
from opsight.llm.ranking import BEST_COLUMNS, Best, ranked

RESULTS = 10
# Terms of queries that all tasks hold at a time.
TERMS_AT_ONCE = 200_000
# Partial scores that a task holds at a time.
PARTIAL_SCORES = 1 << 22

# Everything but digits, letters and bytes of other characters separates terms; A-Z become a-z.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(_TERM_BYTES).split()


class SharedPaths:
    """How to add up the scores of terms for all queries with as few additions as their overlap allows."""

    def __init__(self, queries: list[set[int]], n_terms: int):
        holders: dict[int, list[int]] = {}
        for number, query in enumerate(queries):
            for term in query:
                holders.setdefault(term, []).append(number)
        groups: dict[tuple[int, ...], int] = {}
        self.group_of = np.zeros(n_terms, np.int64)
        for term, numbers in holders.items():
            self.group_of[term] = groups.setdefault(tuple(numbers), len(groups))
        self.n_groups = len(groups)
        by_query: list[list[tuple[int, int]]] = [[] for _ in queries]
        for numbers, group in groups.items():
            for number in numbers:
                by_query[number].append((-len(numbers), group))
        # Each step continues an earlier one by a group of terms; step 0 scores nothing.
        steps: dict[tuple[int, int], int] = {}
        self.end = np.zeros(len(queries), np.int64)
        for number, own in enumerate(by_query):
            at = 0
            for _, group in sorted(own):
                at = steps.setdefault((at, group), len(steps) + 1)
            self.end[number] = at
        self.steps = list(steps)

    def totals(self, term: np.ndarray, doc: np.ndarray, score: np.ndarray, n_docs: int) -> np.ndarray:
        """The total of every query (lines) and document, from the score of each term in each document."""
        groups = np.zeros((self.n_groups, n_docs), np.int64)
        np.add.at(groups, (self.group_of[term], doc), score)
        partial = np.zeros((len(self.steps) + 1, n_docs), np.int64)
        for step, (before, group) in enumerate(self.steps, 1):
            np.add(partial[before], groups[group], out=partial[step])
        return partial[self.end]


def _postings(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and the coded terms in it with their counts."""

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, found, counts = [], [], []
            for text in encoded(frame["text"]):
                words = terms(text)
                code = np.fromiter(map(codes.get, words, repeat(-1)), np.int32, len(words))
                own, times = np.unique(code[code >= 0], return_counts=True)
                sizes.append(len(words))
                found.append(own)
                counts.append(times.astype(np.int32))
            yield pd.DataFrame({"id": frame["id"], "size": sizes, "terms": objects(found), "counts": objects(counts)})

    return docs.mapInPandas(index, "id long, size long, terms array<int>, counts array<int>")


def _search(docs: DataFrame, queries: list[set[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents per query, by its place in ``queries``."""
    codes = {term: code for code, term in enumerate(sorted(set().union(*queries)))}
    postings = written(_postings(docs, codes), "postings")
    with_terms, length = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(codes), np.int64)
    for term, held in holding:
        weight[term] = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held + 1)))
    paths = SharedPaths([{codes[term] for term in query} for query in queries], len(codes))
    step = max(1, PARTIAL_SCORES // (len(paths.steps) + paths.n_groups + len(queries) + 1))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(queries), k)
        for frame in frames:
            frame = frame[frame["terms"].str.len() > 0]
            for start in range(0, len(frame), step):
                part = frame.iloc[start : start + step]
                term, count = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(part)), part["terms"].str.len())
                size_share = 10 + np.array([90 * size * with_terms // length for size in part["size"].tolist()], np.int64)
                value = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * size_share[doc]))
                totals = paths.totals(term, doc, value, len(part))
                best.offer(totals, part["id"].to_numpy(), totals > 0)
        yield best.frame()

    return ranked(postings.mapInPandas(score, BEST_COLUMNS), ["query"], k)


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank, doc_id, score.

    Both sides are split into runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A term counts for more the fewer documents hold it and the more often a document does,
    less so in long documents; all scores are whole numbers. Equal scores rank by smaller id.

    Only documents that score above 0 are returned. Missing and empty texts match nothing. Items that
    repeat another exactly count once. Documents without an id take part, with the smallest id.

    Items are searched in slices with a fixed number of terms, so what tasks hold does not grow
    with their number. Each slice reads the texts once and keeps only its own terms of them.
    """
    rows = identified(docs, id_col, text_col)
    spark = docs.sparkSession
    slices: list[tuple[list, list[set[bytes]]]] = []
    held = TERMS_AT_ONCE
    for item_id, text in items.select(item_col, text_col).distinct().toLocalIterator():
        query = set(terms((text or "").encode("utf-8", "replace")))
        if not query:
            continue
        if held + len(query) > TERMS_AT_ONCE:
            slices.append(([], []))
            held = 0
        held += len(query)
        slices[-1][0].append(item_id)
        slices[-1][1].append(query)
    item_type = items.schema[item_col].dataType.simpleString()
    found = spark.createDataFrame([], f"{item_col} {item_type}, rank int, id long, score long")
    for ids, queries in slices:
        named = spark.createDataFrame(list(enumerate(ids)), f"query int, {item_col} {item_type}")
        best = _search(rows, queries, k).join(F.broadcast(named), "query")
        found = found.unionByName(best.drop("query"))
    return found.select(item_col, "rank", original_id().alias(id_col), "score")
