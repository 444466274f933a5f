"""Documents that hold benchmark passages, also with other numbers, names or units.

Both sides are reduced to templates in lower case: numbers, capitalised names inside a sentence
and units after a number become typed placeholders. Names show only in mixed case, so that
templates that keep them as words are compared too. Windows of template words are looked up by
hash. Within a copy, each slot must stand for one value throughout, as it does in the item.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import blocks, encoded, identified, original_id, row_key, split_words, window_hashes, with_row_keys, written

WINDOW = 8
SHARE = 0.5
# Benchmark items that one pass over the documents looks for.
ITEMS = 50_000
UNITS = "mm cm m km mg g kg t ml l s min h km/h mph ft in lb oz gb mb usd eur dollars euros percent hours minutes days years miles meters"
NUMBER = re.compile(r"(?<!\S)[$€£]?\d[\d.,:/]*%?(?![^\s.,;:!?])")
UNIT = re.compile(r"(?<=\x01 )(?:" + "|".join(map(re.escape, sorted(UNITS.split(), key=len, reverse=True))) + r")(?![^\s.,;:!?])", re.IGNORECASE)
NAME = re.compile(r"(?<=[a-zß-ÿ,] )[A-ZÀ-Þ][a-zß-ÿ]+")
SLOTS = (b"\x01", b"\x02", b"\x03")
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def templates(text: str) -> tuple[bytes, bytes]:
    """``text`` with placeholders, and the same with names kept as words.

    Both have one word for each word of the text that has letters or digits.
    """
    plain = UNIT.sub("\x02", NUMBER.sub("\x01", text))
    named, plain = (encoded([t.casefold()])[0].translate(None, MARKS) for t in (NAME.sub("\x03", plain), plain))
    return named, plain


def windows(words: np.ndarray) -> np.ndarray:
    """Template windows of one text; a shorter text is one window."""
    return window_hashes(words, min(WINDOW, max(1, len(words))))


def consistent(slots: Iterable[tuple[bytes, bytes, bytes]]) -> bool:
    """Whether slots of one kind with equal values on one side have equal ones on the other."""
    there, back = {}, {}
    return all(there.setdefault((kind, a), b) == b and back.setdefault((kind, b), a) == a for kind, a, b in slots)


def held_windows(place: np.ndarray, at: np.ndarray, least: float, fits: Callable[[np.ndarray, np.ndarray], bool]) -> int:
    """The most windows of an item that a document holds in one copy, or 0 if fewer than ``least``.

    The item's window ``place`` matches the document's ``at``. A copy is all matches together, as
    its parts can stand apart, or those that are shifted alike, up to a few words put in or left
    out, or exactly alike. ``fits`` tells whether the matches of a copy agree with each other.
    """
    shift, best = at - place, 0
    for reach in (None, WINDOW - 1, 0):
        order = np.argsort(shift, kind="stable")
        copy = np.zeros(len(at), np.int64)
        if reach is not None:
            copy[order[1:]] = np.cumsum(np.diff(shift[order]) > reach)
        order = np.lexsort((at, place, copy))
        first = np.append(True, (np.diff(copy[order]) != 0) | (np.diff(place[order]) != 0))
        order = order[first]
        size = np.bincount(copy[order])
        begin = np.cumsum(size) - size
        for k in np.argsort(-size, kind="stable").tolist():
            if size[k] < least or size[k] <= best:
                break
            some = order[begin[k] : begin[k] + size[k]]
            if fits(place[some], at[some]):
                best = int(size[k])
        if reach is None and best:
            break
    return best


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``share``.

    Returns the id, ``item_id``, ``n_windows`` (template windows of the item found in the
    document) and ``share``. Items are looked for in passes of a bounded number, each over all
    documents. Items or documents without words match nothing; rows without an id are named by
    NULL; repeated rows give repeated pairs. Empty tables give no pairs.
    """
    wanted = identified(benchmark, "item_id", "text")
    passes = max(1, -(-wanted.count() // ITEMS))
    rows, found = identified(docs, id_col, text_col), None
    for number in range(passes):
        items = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).toPandas()
        some = rows.mapInPandas(_searching(items, share), "id long, item_id long, n_windows long, share double")
        found = some if found is None else found.union(some)
    return found.select(original_id().alias(id_col), original_id("item_id").alias("item_id"), "n_windows", "share")


def _searching(items: pd.DataFrame, share: float):
    texts, ids = items["text"].tolist(), items["id"].tolist()
    forms = [templates(t) for t in texts]
    hashes = [[windows(split_words([f]).hashes) for f in both] for both in forms]
    size = np.array([len(np.unique(named)) for named, _ in hashes], np.int64)
    wide = [min(WINDOW, len(named.split())) for named, _ in forms]
    flat = np.concatenate([*[h for both in hashes for h in both], np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(hashes)), [2 * len(named) for named, _ in hashes])
    place = np.concatenate([*[np.arange(len(h)) for both in hashes for h in both], np.zeros(0, int)])
    order = np.argsort(flat, kind="stable")
    flat, item, place = flat[order], item[order], place[order]
    widths = sorted(set(wide) - {0})

    def raw(text: str) -> list[bytes]:
        return encoded([text.casefold()])[0].translate(None, MARKS).split()

    def entries(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each item window that equals one of ``values``, and which of them."""
        low, times = np.searchsorted(flat, values, "left"), np.searchsorted(flat, values, "right")
        times = times - low
        which = np.repeat(np.arange(len(values)), times)
        return np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which], which

    def matches(doc_at: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Items of which one document can hold enough, with the places of all their matches."""
        distinct, value = np.unique(values, return_inverse=True)
        entry, which = entries(distinct)
        numbers, count = np.unique(np.unique(item[entry] << 32 | place[entry]) >> 32, return_counts=True)
        by_value = np.argsort(value, kind="stable")
        times = np.bincount(value, minlength=len(distinct))
        begin = np.cumsum(times) - times
        for number in numbers[count >= share * size[numbers]].tolist():
            mine = item[entry] == number
            found = [(p, by_value[begin[v] : begin[v] + times[v]]) for p, v in zip(place[entry[mine]].tolist(), which[mine].tolist())]
            both = np.unique(np.concatenate([p << 32 | doc_at[k] for p, k in found]))
            yield number, both >> 32, both & 0xFFFFFFFF

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                hits = []
                for form in zip(*[templates(t) for t in part["text"]]):
                    words = split_words(list(form))
                    text_of = words.text_of
                    for width in widths:
                        values = window_hashes(words.hashes, width)
                        known = np.searchsorted(flat, values, "right") > np.searchsorted(flat, values, "left")
                        at = np.flatnonzero(known & (text_of[: len(values)] == text_of[width - 1 :]))
                        hits.append((at, values[at]))
                at, values = (np.concatenate(h) for h in zip(*hits)) if hits else (np.zeros(0, int), np.zeros(0, np.uint64))
                order = np.argsort(at, kind="stable")
                at, values, out = at[order], values[order], []
                bounds = np.searchsorted(at, words.first)
                for doc in np.flatnonzero(np.diff(bounds)).tolist():
                    some, mine = slice(bounds[doc], bounds[doc + 1]), None
                    for number, places, ats in matches(at[some] - words.first[doc], values[some]):
                        mine = mine or raw(part["text"].iloc[doc])
                        other, form = raw(texts[number]), forms[number][0].split()
                        comparable = len(mine) == words.first[doc + 1] - words.first[doc] and len(other) == len(form)

                        def fits(places: np.ndarray, ats: np.ndarray) -> bool:
                            return not comparable or consistent(
                                (form[p + k], other[p + k], mine[a + k])
                                for p, a in zip(places.tolist(), ats.tolist()) for k in range(wide[number]) if form[p + k] in SLOTS
                            )

                        n = held_windows(places, ats, share * size[number], fits)
                        if n:
                            out.append((part["id"].iloc[doc], ids[number], n, min(1.0, n / size[number])))
                yield pd.DataFrame(out, columns=["id", "item_id", "n_windows", "share"])

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, each judged by its own text."""
    key, rows = row_key(docs), with_row_keys(docs)
    found = written(leaks(rows, benchmark, key).select(key).distinct(), "leaks")
    return rows.join(found, key, "left_anti").select(docs.columns)
