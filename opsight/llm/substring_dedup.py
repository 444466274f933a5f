"""Removal of passages that repeat anywhere in a corpus, found by recompression.

Each text is rewritten in rounds: runs of one symbol and then chosen pairs of neighbours
get new names. A name is a hash of what it stands for, so equal passages get the same
interior names in every task without a dictionary. Each window of words is represented
by one of the names that its own words determine. Only windows whose name turns up twice
are compared in full, which leaves most of the corpus out of the second exchange.

Tasks work on chunks of documents and exchange each name or window once per chunk, so a
passage that a third of all documents share costs as many values as there are chunks.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from opsight.llm.blocks import (
    bucket_count,
    bucket_of,
    chunk_count,
    chunk_of,
    encoded,
    identified,
    lengths,
    mix,
    objects,
    original_id,
    packed,
    span_hashes,
    split_words,
    unpacked,
    window_hashes,
)

WINDOW = 20
ROUNDS = 2
_UNNAMED = np.uint64(1 << 63)


def _renamed(names, start, end, low, high, text):
    """One round: runs, then pairs. ``low`` and ``high`` bound the words that fix a symbol."""
    n = len(names)
    same = np.zeros(n, bool)
    same[1:] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    head = np.flatnonzero(~same)
    last = np.append(head[1:], n) - 1
    count = last - head + 1
    run = np.where(count > 1, mix(names[head] + count.astype(np.uint64)), names[head])
    start, end, text = start[head], end[last], text[head]
    joined = np.zeros(len(head) + 1, bool)
    joined[1:-1] = text[1:] == text[:-1]
    # A symbol is known not to continue only where its neighbours are seen too.
    before, beyond = low[head - 1], high[np.minimum(last + 1, n - 1)]
    low = np.minimum(np.minimum.reduceat(low, head), np.where(joined[:-1], before, start - 1))
    high = np.maximum(np.maximum.reduceat(high, head), np.where(joined[1:], beyond, end + 1))

    left = (mix(run) & np.uint64(1)) == 0
    pair = np.zeros(len(run), bool)
    pair[:-1] = left[:-1] & ~left[1:] & joined[1:-1]
    second = np.zeros(len(run), bool)
    second[1:] = pair[:-1]
    after = np.minimum(np.arange(len(run)) + 1, len(run) - 1)
    before = np.where(joined[:-1], np.roll(low, 1), start - 1)
    beyond = np.where(joined[1:], high[after], end + 1)
    low = np.where(left, low, np.minimum(low, before))
    high = np.where(left, np.maximum(high, beyond), high)
    run = np.where(pair, mix(run * np.uint64(3) + run[after]), run)
    end = np.where(pair, end[after], end)
    keep = ~second
    return run[keep], start[keep], end[keep], low[keep], high[keep], text[keep]


def representatives(words: np.ndarray, text: np.ndarray, window: int = WINDOW):
    """For each window the name that stands for it, and the names that occur twice here.

    Equal windows have the same name wherever they are: only symbols that the window's own
    words determine take part, and among them the smallest name wins. A window without
    such a symbol is represented by one of its words.
    """
    n = len(words)
    if n < window:
        return words[:0], words[:0]
    at = np.arange(n)
    symbols = (words, at, at + 1, at, at + 1, text)
    for _ in range(ROUNDS):
        symbols = _renamed(*symbols)
    low, high = symbols[3], symbols[4]
    reach = max(1, window * 3 // 5)
    inside = (low >= 0) & (high <= n) & (high - low <= reach)
    inside[inside] &= (text[low[inside]] == symbols[5][inside]) & (text[high[inside] - 1] == symbols[5][inside])
    low, high = low[inside], high[inside]
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    value = (words >> np.uint64(1)) | _UNNAMED
    # Of several symbols at one word the longest counts, as in every other copy of the window.
    longest = np.append(low[1:] != low[:-1], True)[: len(low)]
    low, high = low[longest], high[longest]
    value[low] = span_hashes(words, low, high) >> np.uint64(1)

    least, width = value, 1
    slots = window - reach + 1
    while width < slots:
        step = min(width, slots - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    found, times = np.unique(value, return_counts=True)
    return least[: max(0, n - window + 1)], found[times > 1]


def _inside(text: np.ndarray, window: int) -> np.ndarray:
    """Which windows lie in one text."""
    n = len(text) - window + 1
    return text[:n] == text[window - 1 :] if n > 0 else np.zeros(0, bool)


def _sorted(docs: pd.DataFrame) -> pd.DataFrame:
    return docs.sort_values(["id", "text"], kind="stable", ignore_index=True)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Texts without the words that repeat an earlier passage of ``window`` words or more.

    A word goes if some window over it also begins earlier: in a document with a smaller
    id, or earlier in the same one. Returns the id, ``text`` (kept words joined by single
    spaces), ``n_words`` and ``n_removed``.

    A missing text is empty. Rows without an id count as one document before all others.
    Rows that share an id are read in the order of their texts, so a second identical row
    loses its repeated passages. Texts shorter than the window stay whole; an empty table
    gives an empty one. Other columns are ignored.
    """
    count, chunks = bucket_count(docs.sparkSession), chunk_count(docs.sparkSession)
    rows = identified(docs, id_col, text_col).withColumn("chunk", chunk_of("id", chunks))

    def read(part: pd.DataFrame):
        part = _sorted(part)
        texts = encoded(part["text"])
        words = split_words(texts)
        return part, texts, words, words.text_of

    def names(part: pd.DataFrame) -> pd.DataFrame:
        chunk = part["chunk"].iloc[0]
        _, _, words, text = read(part)
        least, _ = representatives(words.hashes, text, window)
        found = np.unique(least[_inside(text, window)])
        return packed(bucket_of(mix(found), count), count, hashes=found).assign(chunk=chunk)

    def shared(offers: pd.DataFrame) -> pd.DataFrame:
        found = unpacked(offers["hashes"], np.uint64)
        chunk = np.repeat(offers["chunk"].to_numpy(), lengths(offers["hashes"]))
        _, which, times = np.unique(found, return_inverse=True, return_counts=True)
        again = times[which] > 1
        return packed(chunk[again], chunks, hashes=found[again]).rename(columns={"bucket": "chunk"})

    def windows(part: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(part):
            nothing = np.zeros(0, np.int64)
            return packed(nothing, count, hashes=nothing, ids=nothing).assign(chunk=0)
        chunk = part["chunk"].iloc[0]
        part, _, words, text = read(part)
        least, local = representatives(words.hashes, text, window)
        known = np.union1d(local, unpacked(replies["hashes"], np.uint64))
        at = np.flatnonzero(_inside(text, window))
        at = at[np.isin(least[at], known)]
        found, first = np.unique(window_hashes(words.hashes, window)[at], return_index=True)
        ids = part["id"].to_numpy()[text[at[first]]]
        return packed(bucket_of(found, count), count, hashes=found, ids=ids).assign(chunk=chunk)

    def later(offers: pd.DataFrame) -> pd.DataFrame:
        found, ids = unpacked(offers["hashes"], np.uint64), unpacked(offers["ids"], np.int64)
        chunk = np.repeat(offers["chunk"].to_numpy(), lengths(offers["hashes"]))
        order = np.lexsort((ids, found))
        again = order[1:][found[order[1:]] == found[order[:-1]]]
        return packed(chunk[again], chunks, hashes=found[again]).rename(columns={"bucket": "chunk"})

    def kept(part: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(part):
            return pd.DataFrame({"id": [], "text": objects([]), "n_words": [], "n_removed": []})
        part, texts, words, text = read(part)
        at = np.flatnonzero(_inside(text, window))
        found = window_hashes(words.hashes, window)[at]
        _, first, which = np.unique(found, return_index=True, return_inverse=True)
        gone = at[(first[which] != np.arange(len(at))) | np.isin(found, unpacked(replies["hashes"], np.uint64))]
        cover = np.zeros(len(text) + window + 1, np.int64)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + window, -1)
        stay = np.cumsum(cover)[: len(text)] == 0
        removed = np.diff(np.append(0, np.cumsum(~stay))[words.first])
        out = []
        for k, data in enumerate(texts):
            pieces = data.split()
            if removed[k]:
                pieces = compress(pieces, stay[words.first[k] : words.first[k + 1]].tolist())
            out.append(b" ".join(pieces).decode("utf-8", "replace"))
        return pd.DataFrame({"id": part["id"], "text": out, "n_words": np.diff(words.first), "n_removed": removed})

    by_chunk = rows.groupBy("chunk")
    offers = "bucket int, hashes binary, chunk int"
    replies = "chunk int, hashes binary"
    first = by_chunk.applyInPandas(names, offers).groupBy("bucket").applyInPandas(shared, replies)
    second = (
        by_chunk.cogroup(first.groupBy("chunk"))
        .applyInPandas(windows, "bucket int, hashes binary, ids binary, chunk int")
        .groupBy("bucket")
        .applyInPandas(later, replies)
    )
    result = by_chunk.cogroup(second.groupBy("chunk")).applyInPandas(
        kept, "id long, text string, n_words long, n_removed long"
    )
    return result.select(original_id().alias(id_col), "text", "n_words", "n_removed")
