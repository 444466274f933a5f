"""Quality filter: what a text looks like, weighed by how good its host and path have been.

A linear classifier, trained on labelled documents, gives the evidence of one text. The rate
of good documents of each host is shrunk toward the rate of the corpus, and that of each
path toward its host, so that a site with few documents is judged like the average one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import blocks, encoded, identified, objects, row_key, split_words, unpacked, written, with_row_keys

# The classifier is fitted on at most this many labelled documents.
LABELLED = 5_000
# Bounds for how many documents a common rate weighs against those of a site.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e6
UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
SYMBOLS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_SPACE = bytes.maketrans(SYMBOLS, b" " * len(SYMBOLS))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares that describe each text, its distinct words and the text each belongs to."""
    words = split_words([t.translate(_TO_SPACE) for t in texts], fold_case=True)
    pairs = np.lexsort((words.hashes, words.text_of))
    found, owner = words.hashes[pairs], words.text_of[pairs]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    size = np.maximum(1, [len(t) for t in texts])
    count = np.maximum(1, np.diff(words.first))
    share = lambda letters: np.array([len(t) - len(t.translate(None, letters)) for t in texts]) / size
    distinct = np.bincount(owner, minlength=len(texts)) / count
    shape = [share(UPPER), share(DIGITS), share(SYMBOLS), distinct * np.log1p(count), distinct, np.log1p(count), size / count / 10]
    return np.column_stack(shape), found, owner


def fit(shape: np.ndarray, words: np.ndarray, owner: np.ndarray, good: np.ndarray) -> dict:
    """Logistic regression on the shape of a text and the words that tell the classes apart."""
    found, at = np.unique(words, return_inverse=True)
    rate = good.mean()
    total, hits = np.bincount(at, minlength=len(found)), np.bincount(at, good[owner], len(found))
    surprise = np.abs(hits - total * rate) / np.sqrt(np.maximum(1e-9, total * rate * (1 - rate)))
    telling = (surprise > 4) & (total >= 5)
    column = np.cumsum(telling) - 1
    used = telling[at]
    rows, columns = owner[used], column[at[used]]
    center, spread = shape.mean(0), shape.std(0) + 1e-9
    x = (shape - center) / spread
    x = np.column_stack([x, x**2])
    dense, sparse, bias = np.zeros(x.shape[1]), np.zeros(telling.sum()), np.log(rate / (1 - rate))
    past = [1e-6, np.full(len(dense), 1e-6), np.full(len(sparse), 1e-6)]
    for _ in range(400):
        score = bias + x @ dense + np.bincount(rows, sparse[columns], len(x))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        steps = [error.mean(), x.T @ error / len(x) + 1e-4 * dense, np.bincount(columns, error[rows], len(sparse)) / len(x) + 1e-5 * sparse]
        past = [p + g * g for p, g in zip(past, steps)]
        bias, dense, sparse = (w - 0.3 * g / np.sqrt(p) for w, g, p in zip((bias, dense, sparse), steps, past))
    return {"center": center, "spread": spread, "dense": dense, "bias": bias, "words": found[telling], "weights": sparse, "rate": rate}


def evidence(model: dict, texts: list[bytes]) -> np.ndarray:
    """Log odds that each text is good."""
    shape, found, owner = features(texts)
    x = np.clip((shape - model["center"]) / model["spread"], -10, 10)
    score = model["bias"] + np.column_stack([x, x**2]) @ model["dense"]
    if len(model["words"]):
        at = np.minimum(np.searchsorted(model["words"], found), len(model["words"]) - 1)
        score = score + np.bincount(owner, np.where(model["words"][at] == found, model["weights"][at], 0.0), len(texts))
    return np.clip(score, -30, 30)


def trained(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, labelled: int = LABELLED) -> dict | None:
    """A classifier fitted on ``labelled`` documents drawn by a hash of their ids, or None if
    the labels do not show both good and bad documents."""
    good = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"), F.expr("quality = 1 and toxic = 0").cast("double").alias("good")
    )
    # Only ids take part in the draw. The hash leaves a few more than wanted, whatever the number of labels.
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    share = 1.2 * (labelled + 100) / max(1, good.count())
    drawn = good.where(draw < int(min(1.0, share) * (1 << 40))).orderBy(draw, "id", "good").limit(labelled)
    sample = identified(docs, id_col, text_col).join(F.broadcast(drawn), "id")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                shape, found, owner = features(encoded(part["text"]))
                bounds = np.searchsorted(owner, np.arange(len(part) + 1))
                words = objects(found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:]))
                yield pd.DataFrame({"good": part["good"].to_numpy(), "shape": objects(r.tobytes() for r in shape), "words": words})

    rows = sample.mapInPandas(describe, "good double, shape binary, words binary").toPandas()
    target = rows["good"].to_numpy()
    if len(np.unique(target)) < 2:
        return None
    shape = np.stack([np.frombuffer(s) for s in rows["shape"]])
    owner = np.repeat(np.arange(len(rows)), [len(w) // 8 for w in rows["words"]])
    return fit(shape, unpacked(rows["words"], np.uint64), owner, target)


def prior_weights(hosts: DataFrame, rate: float) -> tuple[float, float, float]:
    """The corpus' share of good documents, and how many documents it weighs for a host, and a host for a path.

    ``hosts`` has the good and all documents of each host, its number of paths, and over these
    the ``squares`` of good ones by size and of ``sizes``. The less the true rates of sites differ, beyond
    what chance gives to sites of their sizes, the more weight the common rate gets.
    """
    by_host = F.col("host_good") ** 2 / F.col("host_n")
    total = hosts.agg(
        F.sum("host_good"), F.sum("host_n"), F.count("*"), F.sum("paths"), F.sum(by_host), F.sum("squares"),
        F.sum(F.col("host_n") ** 2), F.sum(F.col("sizes") / F.col("host_n")),
    ).first()
    if not total[1]:
        return rate, MOST_WEIGHT, MOST_WEIGHT
    good, n, n_hosts, n_paths, host_squares, path_squares, host_sizes, path_sizes = map(float, total)
    share = good / n
    chance = share * (1 - share)

    def weight(squares: float, groups: float, size: float) -> float:
        spread = (squares - groups * chance) / size if size > 0 else 0.0
        return min(MOST_WEIGHT, max(LEAST_WEIGHT, chance / spread - 1)) if spread > 0 else MOST_WEIGHT

    return share, weight(host_squares - n * share**2, n_hosts - 1, n - host_sizes / n), weight(path_squares - host_squares, n_paths - n_hosts, n - path_sizes)


def scored(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", host_col="source", path_col="lang", key_col=None) -> DataFrame:
    """Each document with ``evidence``, ``site_rate``, ``probability`` of being good and ``keep``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; good means 1 and 0. Documents with a
    probability of at least one half are kept. Documents without a host or path share one.
    Missing texts are empty and judged as such. Without labels of both classes everything is
    kept. Rows that share an id are judged by their own texts. No documents give no rows.
    Rows are named by ``key_col``, or by their ids without one.
    """
    key_col = key_col or id_col
    model = trained(docs, labels, id_col, text_col)
    rate = model["rate"] if model else 1.0

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                odds = evidence(model, encoded(part["text"])) if model else np.full(len(part), 30.0)
                yield part.drop(columns="text").assign(evidence=odds)

    rows = docs.select(
        F.col(key_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
    )
    scores = written(rows.mapInPandas(score, "id string, host string, path string, evidence double"), "quality")
    good = F.sum(1 / (1 + F.exp(-F.col("evidence"))))
    paths = scores.groupBy("host", "path").agg(good.alias("good"), F.count("*").alias("n"))
    paths = written(paths, "quality")
    within = F.sum(F.col("good") ** 2 / F.col("n")).alias("squares"), F.sum(F.col("n") ** 2).alias("sizes")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"), F.count("*").alias("paths"), *within)
    corpus, host_weight, path_weight = prior_weights(hosts, rate)
    host_rate = (F.col("host_good") + host_weight * corpus) / (F.col("host_n") + host_weight)
    rates = paths.join(hosts, "host").select("host", "path", ((F.col("good") + path_weight * host_rate) / (F.col("n") + path_weight)).alias("site_rate"))
    log_odds = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    odds = F.col("evidence") - log_odds(F.lit(float(rate))) + log_odds(F.col("site_rate"))
    return scores.join(rates, ["host", "path"]).select(
        F.col("id").cast(docs.schema[key_col].dataType).alias(key_col), "evidence", "site_rate",
        (1 / (1 + F.exp(-odds))).alias("probability"), (odds >= 0).alias("keep"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that the filter rejects, each judged by its own text."""
    key, rows = row_key(docs), with_row_keys(docs, id_col)
    rejected = scored(rows, labels, id_col, key_col=key).where("not keep").select(key)
    return rows.join(rejected, key, "left_anti").select(docs.columns)
