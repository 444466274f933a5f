"""Scores of texts under a log-bilinear language model.

Words fall into classes by how they end, which says much about their language and part of
speech. A neural model predicts the class of the next word from those of the last two: its
score is bilinear in learned vectors of context and target. It is trained with
noise-contrastive estimation on how often each context meets each class in all training
texts. The probability of a word within its class comes from exact corpus counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import (
    blocks,
    bucket_count,
    bucket_of,
    chunk_count,
    chunk_of,
    encoded,
    identified,
    lengths,
    mix,
    original_id,
    packed,
    split_words,
    unpacked,
    written,
)

CLASSES = 64
END = CLASSES
END_HASH = np.uint64(1)
SIZE = 24
NOISE = 5.0
SMOOTHING = 0.1


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word and of the end of each text, and where texts begin."""
    words = split_words(encoded(texts), fold_case=True)
    ends = words.first[1:]
    kind = (mix(words.tails.astype(np.uint64) + np.uint64(7)) % np.uint64(CLASSES)).astype(np.int64)
    return np.insert(words.hashes, ends, END_HASH), np.insert(kind, ends, END), words.first + np.arange(len(words.first))


def contexts(kind: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; the end stands before a text."""
    before = np.append(END, kind[:-1])[: len(kind)]
    earlier = np.where(before == END, END, np.append([END, END], kind[:-2])[: len(kind)])
    return earlier * (CLASSES + 1) + before


def train(counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Log10 probability of each class after each context, from counts of the same shape.

    Every step weighs each observed class against noise drawn from the class frequencies;
    with so few classes the noise is summed instead of sampled.
    """
    n = CLASSES + 1
    rng = np.random.default_rng(0)
    total = max(1.0, counts.sum())
    noise = (counts.sum(0) + 1) / (counts.sum() + n)
    seen, context = counts / total, counts.sum(1, keepdims=True) / total
    weights = [rng.normal(0, 0.1, (n, SIZE)) for _ in range(3)] + [np.log(noise)]
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        far, near, target, bias = weights
        mixed = (far[:, None, :] + near[None, :, :]).reshape(n * n, SIZE)
        score = mixed @ target.T + bias
        data = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - score, -30, 30)))
        error = NOISE * context * noise * data - seen * (1 - data)
        back = (error @ target).reshape(n, n, SIZE)
        slopes = [back.sum(1), back.sum(0), error.T @ mixed, error.sum(0)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] = weights[k] - 0.05 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
    far, near, target, bias = weights
    score = (far[:, None, :] + near[None, :, :]).reshape(n * n, SIZE) @ target.T + bias
    top = score.max(1, keepdims=True)
    return (score - top - np.log(np.exp(score - top).sum(1, keepdims=True))) / np.log(10)


def class_counts(rows: DataFrame) -> np.ndarray:
    """How often each class follows each context in all of ``rows``."""
    n = CLASSES + 1

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n**3, np.int64)
        for frame in frames:
            for part in blocks(frame):
                _, kind, _ = tokens(part["text"])
                total += np.bincount(contexts(kind) * n + kind, minlength=n**3)
        if total.any():
            share = TaskContext.get().partitionId() % 64
            yield pd.DataFrame({"part": range(n), "share": share, "counts": [t.tobytes() for t in total.reshape(n, -1)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return part.head(1).assign(counts=[np.sum([np.frombuffer(c, np.int64) for c in part["counts"]], axis=0).tobytes()])

    schema = "part int, share int, counts binary"
    sums = rows.mapInPandas(count, schema).groupBy("part", "share").applyInPandas(add, schema)
    total = np.zeros((n, n * n), np.int64)
    for row in sums.groupBy("part").applyInPandas(add, schema).toLocalIterator():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.reshape(n * n, n)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, and what word frequencies alone would give.

    Learns from the documents whose CRC-32 of the id as text is not divisible by ten; the
    others are ``held_out``. Tokens are words between ASCII white space, A to Z lowered, and
    one end for each text. Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` and ``score``.

    A missing text is empty and has only its end. Rows without an id are held out. Repeated
    rows are learned from and scored one by one. Other columns are ignored; an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    count, chunks = bucket_count(spark), chunk_count(spark)
    held = F.coalesce(F.crc32(original_id().cast("string")) % 10 == 0, F.lit(True))
    rows = identified(docs, id_col, text_col).withColumn("held_out", held)
    known = rows.where("not held_out")
    model = train(class_counts(known))

    def offer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                words, kind, _ = tokens(part["text"])
                found, first, times = np.unique(words, return_index=True, return_counts=True)
                yield packed(bucket_of(mix(found), count), count, words=found, kinds=kind[first].astype(np.uint8), counts=times.astype(np.int64))

    def add(part: pd.DataFrame) -> pd.DataFrame:
        found, first, at = np.unique(unpacked(part["words"], np.uint64), return_index=True, return_inverse=True)
        times = np.bincount(at, unpacked(part["counts"], np.int64)).astype(np.int64)
        kind = unpacked(part["kinds"], np.uint8)[first]
        sums = np.bincount(kind, times, CLASSES + 1).astype(np.int64), np.bincount(kind, minlength=CLASSES + 1).astype(np.int64)
        out = packed(np.zeros(len(found), np.int64), 1, words=found, counts=times)
        return out.assign(bucket=part["bucket"].iloc[0], class_tokens=[sums[0].tolist()], class_words=[sums[1].tolist()])

    schema = "bucket int, words binary, kinds binary, counts binary"
    table = known.mapInPandas(offer, schema).groupBy("bucket").applyInPandas(
        add, "bucket int, words binary, counts binary, class_tokens array<long>, class_words array<long>"
    )
    table = written(table, "words")
    sums = {c: np.zeros(CLASSES + 1) for c in ("class_tokens", "class_words")}
    for column, total in sums.items():
        for row in table.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            total[row.pos] = row.n
    train_tokens, distinct = int(sums["class_tokens"].sum()), int(sums["class_words"].sum())
    in_class = np.log10(sums["class_tokens"] + SMOOTHING * (sums["class_words"] + 1))
    in_corpus = np.log10(train_tokens + SMOOTHING * (distinct + 1))
    by_chunk = rows.withColumn("chunk", chunk_of("id", chunks)).groupBy("chunk")

    def ask(part: pd.DataFrame) -> pd.DataFrame:
        found = np.unique(np.concatenate([np.unique(tokens(p["text"])[0]) for p in blocks(part)]))
        return packed(bucket_of(mix(found), count), count, words=found).assign(chunk=part["chunk"].iloc[0])

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        words, counts = unpacked(held["words"], np.uint64), unpacked(held["counts"], np.int64)
        found = unpacked(asked["words"], np.uint64)
        chunk = np.repeat(asked["chunk"].to_numpy(np.int64), lengths(asked["words"]))
        seen = np.isin(found, words)
        found, chunk = found[seen], chunk[seen]
        return packed(chunk, chunks, words=found, counts=counts[np.searchsorted(words, found)]).rename(columns={"bucket": "chunk"})

    def score(part: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        words, counts = unpacked(replies["words"], np.uint64), unpacked(replies["counts"], np.int64)
        order = np.argsort(words)
        # A last entry that no word equals keeps lookups inside the table.
        words, counts = np.append(words[order], np.uint64(2**64 - 1)), np.append(counts[order], 0)
        out = []
        for rows in blocks(part):
            found, kind, first = tokens(rows["text"])
            at = np.searchsorted(words, found)
            times = np.where(words[at] == found, counts[at], 0)
            share = np.log10(times + SMOOTHING)
            total = lambda values: np.add.reduceat(values, first[:-1])
            out.append(pd.DataFrame({
                "id": rows["id"], "held_out": rows["held_out"], "n_tokens": np.diff(first), "n_known": total((times > 0).astype(np.int64)),
                "base_score": total(share - in_corpus), "score": total(model[contexts(kind), kind] + share - in_class[kind]),
            }))
        return pd.concat(out) if out else pd.DataFrame(columns=["id", "held_out", "n_tokens", "n_known", "base_score", "score"], dtype=float)

    replies = (
        by_chunk.applyInPandas(ask, "bucket int, words binary, chunk int")
        .groupBy("bucket")
        .cogroup(table.groupBy("bucket"))
        .applyInPandas(answer, "chunk int, words binary, counts binary")
    )
    result = by_chunk.cogroup(replies.groupBy("chunk")).applyInPandas(
        score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return result.select(
        original_id().alias(id_col), "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
