"""Packing of tokenized documents into sequences of fixed length.

How full sequences can get depends only on how many pieces there are of each length, a
table no longer than a sequence. The plan is made on that table. Pieces above a third of a
sequence come first: at most two fit in one, so each is matched with the largest partner
that fits. Shorter pieces then go where they leave the smallest gap. Each piece finds its
place in the plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm.blocks import blocks, chunk_count, identified, objects, original_id, written

CAPACITY = 1024
END_ID = 2
# How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tiktoken.Encoding] = {}


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer in the JSON file at ``path``, its special strings included."""
    if path not in _encodings:
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        byte_of = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(map(byte_of.get, t)): k for t, k in tokenizer["model"]["vocab"].items() if t not in special}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Token ids of whole documents, an end id after each, cut to fit into sequences.

    Only documents longer than ``capacity`` are cut: all pieces but the first have exactly
    that length. Returns the id, ``piece``, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).

    A missing text is empty and gives one piece with the end id. Repeated rows and rows
    without an id are packed like others. An empty table gives an empty one.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(tokenizer)
        for frame in frames:
            for part in blocks(frame):
                rows = []
                for doc, text in zip(part["id"].tolist(), part["text"].tolist()):
                    ids = np.array([*encoding.encode(text, allowed_special="all"), END_ID], "<u4")
                    ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity)
                        start = 0 if piece == 0 else start
                        rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                doc, piece, start, length, ids = zip(*rows)
                yield pd.DataFrame({"id": doc, "piece": piece, "start": start, "length": length, "ids": objects(ids)})

    pieces = identified(docs, id_col, text_col).mapInPandas(cut, "id long, piece int, start long, length long, ids binary")
    return pieces.select(original_id().alias(id_col), "piece", "start", "length", "ids")


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    Returns rows (length, first rank, last rank, first sequence, copies, offset): from its
    first rank on, every ``copies`` pieces of that length fill one sequence from ``offset``.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    bins: list[tuple[int, int, tuple]] = []  # gap, how many such sequences, their (length, copies)
    large = sorted(length for length in left if length * 3 > capacity)
    while large:
        most = large[-1]
        at = bisect_left(large, capacity - most + 1) - 1
        partner = large[at] if at >= 0 else 0
        if partner == most:
            pairs, single = divmod(left[most], 2)
            n, kept = pairs, ((most, 2),)
            left[most] = single
            if not n:
                partner = large[at - 1] if at else 0
        if partner != most:
            n = min(left[most], left[partner]) if partner else left[most]
            kept = ((most, 1), (partner, 1)) if partner else ((most, 1),)
            left[most] -= n
            if partner:
                left[partner] -= n
        insort(bins, (capacity - sum(length * k for length, k in kept), n, kept))
        large = [length for length in large if left[length]]

    for length in sorted((k for k in left if k * 3 <= capacity), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(bins, (length,))
            gap, many, kept = bins.pop(at) if at < len(bins) else (capacity, n, ())
            copies = min(gap // length, n)
            used = min(many, n // copies)
            if many > used and kept:
                insort(bins, (gap, many - used, kept))
            insort(bins, (gap - copies * length, used, (*kept, (length, copies))))
            n -= used * copies

    plan, rank, sequence = [], Counter(), 0
    for _, many, kept in bins:
        offset = 0
        for length, copies in kept:
            plan.append((length, rank[length], rank[length] + many * copies - 1, sequence, copies, offset))
            rank[length] += many * copies
            offset += length * copies
        sequence += many
    return plan


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and the offset where each is placed, without gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and should be a stored table, as it is
    read twice. ``keys`` tell its rows apart; identical rows get places of their own. Adds
    ``sequence_id`` and ``offset``. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    shares = chunk_count(spark)
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(shares)))
    counts = pieces.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    begin = counts.select("length", "_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(totals, capacity), "length long, _first long, _last long, _sequence long, _copies long, _offset long"
    )
    place = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*keys)) - 1
    ranked = pieces.withColumn("_place", place).join(begin, ["length", "_share"]).withColumn("_rank", F.expr("_before + _place"))
    # The plan has a few rows for each possible length, whatever the size of the corpus.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.expr("_rank between _first and _last")).drop(plan["length"])
    return placed.select(
        *[c for c in pieces.columns if c != "_share"],
        F.expr("_sequence + (_rank - _first) div _copies").alias("sequence_id"),
        F.expr("_offset + (_rank - _first) % _copies * length").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    pieces = written(token_pieces(docs, tokenizer, id_col, text_col, capacity), "pieces")
    return pack(pieces, [id_col, "piece"], capacity)
