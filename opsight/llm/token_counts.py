"""Exact token counts of every prefix of a text.

Byte-pair encoding splits a word so that each token fits the one before it. The encoding of
a prefix therefore ends in one token and otherwise equals the encoding of a shorter prefix,
whose count is known: one pass over a word gives the counts of all its prefixes. Texts keep
only the change from one character to the next, so that any cut or budget can be answered
later without encoding again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from opsight.llm.blocks import identified, objects, original_id
from opsight.llm.packing import byte_letters

END = "</w>"
KEPT_WORDS = 500_000
# How the tokenizer splits lower-case text into words; white space separates them.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


SPACES = re.compile("[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def normalized(text: str) -> str:
    """``text`` composed and in lower case, with a space for each white space."""
    # Lowering a whole text would give the last letter of a Greek word a form of its own.
    return SPACES.sub(" ", unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class PrefixCounter:
    """Counts tokens as the word-level BPE tokenizer in the JSON file at ``path`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        made = {a + b for a, b in merges}
        atoms = [t for t in parts["model"]["vocab"] if t not in made]
        # Tokens are numbered in the order of their merges; what no merge makes comes first.
        self.number = {t: k for k, t in enumerate(atoms)}
        self.atoms = len(atoms)
        self.halves = [(k, k) for k in range(self.atoms)]
        self.joined = {}
        for first, second in merges:
            pair = self.number[first], self.number[second]
            self.joined[pair] = self.number[first + second] = len(self.halves)
            self.halves.append(pair)
        self.closed = {t.removesuffix(END): k for t, k in self.number.items() if t.endswith(END)}
        # Every ending of a token, with the tokens that it is itself inside and at the end of a word.
        endings = {t[k:] for t in self.closed.keys() | self.number.keys() for k in range(len(t))}
        self.endings = {t: (self.number.get(t), self.closed.get(t)) for t in endings}
        self.letters = byte_letters()
        specials = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile("(" + "|".join(specials) + ")") if specials else None
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.states = {"": (-1, 0, 0)}
        self.fits: dict[tuple[int, int], bool] = {}

    def follows(self, first: int, second: int) -> bool:
        """Whether both tokens stay as they are next to each other.

        Undoes their merges from the last one back. They would not stay if the parts that
        touch could have merged before that.
        """
        limit = len(self.halves)
        while self.joined.get((first, second), limit) >= limit:
            if max(first, second) < self.atoms:
                return True
            if first > second:
                limit, first = first, self.halves[first][1]
            else:
                # Of two equal merges the left one comes first.
                limit, second = second + 1, self.halves[second][0]
        return False

    def fit(self, first: int, second: int) -> bool:
        """``follows``, remembered."""
        known = self.fits.get((first, second))
        if known is None:
            if len(self.fits) > KEPT_WORDS:
                self.fits.clear()
            known = self.fits[first, second] = self.follows(first, second)
        return known

    def prefix(self, letters: str) -> tuple[int, int, int]:
        """For a prefix whose own prefixes are known: its last token and its count if the
        word goes on, and its count if the word ends there."""
        open_end = whole = None
        tokens = []
        for start in range(len(letters) - 1, -1, -1):
            ending = self.endings.get(letters[start:])
            if ending is None:
                break
            if ending != (None, None):
                tokens.append((start, *ending))
        for start, token, closed in reversed(tokens):
            last, count, _ = self.states[letters[:start]]
            if open_end is None and token is not None and (not start or self.fit(last, token)):
                open_end = (token, count + 1)
            if whole is None and closed is not None and (not start or self.fit(last, closed)):
                whole = count + 1
            if whole and open_end:
                break
        return (*open_end, whole)

    def changes(self, part: str) -> bytes:
        """By how much each character of ``part``, a text without spaces, changes the count."""
        steps = []
        for word in SPLIT.findall(part):
            known = self.words.get(word)
            if known is None:
                if len(self.words) > KEPT_WORDS:
                    self.words.clear()
                known = self.words[word] = self.word_changes(word)
            steps.append(known)
        return b"".join(steps)

    def word_changes(self, word: str) -> bytes:
        if len(self.states) > KEPT_WORDS:
            self.states = {"": (-1, 0, 0)}
        steps = bytearray()
        data = word.encode("utf-8", "replace")
        letters, before = "".join([self.letters[b] for b in data]), 0
        for end in range(1, len(data) + 1):
            head = letters[:end]
            state = self.states.get(head)
            if state is None:
                state = self.states[head] = self.prefix(head)
            if end == len(data) or data[end] & 0xC0 != 0x80:
                steps.append((state[2] - before) & 255)
                before = state[2]
        return bytes(steps)

    def increments(self, text: str) -> bytes:
        """A signed byte for each character of the normalized text; their sum counts its tokens."""
        if self.special and self.special.search(text):
            out = []
            for k, part in enumerate(self.special.split(text)):
                steps = np.frombuffer(self.plain(part), np.int8).copy()
                if k % 2:
                    steps[-1] += 1 - steps.sum()
                out.append(steps.tobytes())
            return b"".join(out)
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        parts = normalized(text).split(" ")
        try:
            return b"\0".join(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > KEPT_WORDS:
                self.known.clear()
            for part in parts:
                if part not in self.known:
                    self.known[part] = self.changes(part)
            return b"\0".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter for a tokenizer, kept with the words it knows from one task to the next."""
    return PrefixCounter(path)


def prefix_tokens(increments: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters."""
    return int(np.frombuffer(increments, np.int8)[:characters].sum(dtype=np.int64))


def longest_prefix(increments: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(increments, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of whole texts and of all their prefixes, as the tokenizer itself gives them.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``increments``, from which
    ``prefix_tokens`` and ``longest_prefix`` answer questions about parts. Positions are
    those of the normalized text: composed, in lower case, with a space for each white space.

    A missing text is empty and has no tokens. Repeated rows and rows without an id are
    counted like others. An empty table gives an empty one. Other columns are ignored.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(tokenizer)
        for frame in frames:
            steps = [counter.increments(text) for text in frame["text"]]
            yield pd.DataFrame({
                "id": frame["id"],
                "n_bytes": [len(text.encode("utf-8", "replace")) for text in frame["text"]],
                "n_tokens": [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps],
                "increments": objects(steps),
            })

    counted = identified(docs, id_col, text_col).mapInPandas(count, "id long, n_bytes long, n_tokens long, increments binary")
    return counted.select(original_id().alias(id_col), "n_bytes", "n_tokens", "increments")
