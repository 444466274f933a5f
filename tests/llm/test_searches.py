"""Hard negatives and lexical search against plain versions that score every row for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.llm import hard_negatives as mining
from opsight.llm import lexical_search
from opsight.llm.ranking import Best


def plain_negatives(rows, anchors):
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v, label in rows}
    label_of = {i: label for i, _, label in rows}
    expected = []
    for a in anchors:
        def best(allowed):
            scored = [(-sum(p * q for p, q in zip(whole[a], whole[i])), i) for i in whole if len(whole[i]) == len(whole[a]) and i != a]
            return [(-s, i) for s, i in sorted(scored) if allowed(-s, i)]

        for positive_score, positive in best(lambda s, i: label_of[i] == label_of[a])[:5]:
            near = best(lambda s, i: label_of[i] != label_of[a] and 30 * positive_score <= 100 * s <= 90 * positive_score)
            expected += [(a, positive, k, i, positive_score, s) for k, (s, i) in enumerate(near[:10], 1)]
    return expected


@pytest.mark.parametrize("scale,anchor_values", [(1.0, 1 << 20), (1.0, 30), (1e4, 1 << 20), (1e6, 1 << 20)])
def test_hard_negatives_match_all_products(spark, monkeypatch, scale, anchor_values):
    monkeypatch.setattr(mining, "ANCHOR_VALUES", anchor_values)
    monkeypatch.setattr(mining, "SCORES", 500)
    rng = np.random.default_rng(2)
    x = rng.integers(-2, 4, (120, 6)) * scale / 4  # few distinct values, so many scores are equal
    rows = [(i, v, i % 3) for i, v in enumerate(x.tolist())] + [(500, [1.0, 2.0], 1), (510, [2.0, 1.0], 1), (511, [1.0, 1.0], 2)]
    odd = [(600, None, 1), (610, [1.0] * 6, None), (620, [float("inf")] * 6, 1), (630, [None] * 6, 1), (640, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = mining.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows, [i for i, _, _ in rows if i % 10 == 0]))
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def plain_search(docs, items, k=10):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = {i: Counter(split(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n, length = len(counts), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    expected = []
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            m = 100 - 90 + 90 * c.total() * n // length
            for t in set(split(text)) & set(c):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                scores[i] = scores.get(i, 0) + w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return expected


@pytest.mark.parametrize("terms_at_once,partial", [(200_000, 1 << 22), (12, 40)])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, terms_at_once, partial):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(lexical_search, "PARTIAL_SCORES", partial)
    rng = np.random.default_rng(4)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x_y", "12", "don't", "naïve", "end.", "日本"] + [f"w{i}" for i in range(30)]
    text = [" ".join(rng.choice(words, rng.integers(1, 40))) for _ in range(150)]
    docs = list(enumerate([*text, *text[:20], None, "", " ... ", "rare " * 5000]))
    items = [(i, " ".join(rng.choice(words, 8))) for i in range(12)] + [(50, None), (51, "??"), (52, "Rare alpha"), (53, "nowhere")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = lexical_search.search(df, wanted).collect()
    assert sorted(map(tuple, got)) == sorted(plain_search(docs, items))
    assert lexical_search.search(df.limit(0), wanted).collect() == []
    assert lexical_search.search(df, wanted.limit(0)).collect() == []


def test_queries_that_overlap_share_their_additions():
    common = set(range(20))
    paths = lexical_search.SharedPaths([common | {20 + i} for i in range(50)], 70)
    assert len(paths.steps) == 51  # the common terms once, then one step each
    totals = paths.totals(np.arange(70), np.zeros(70, int), np.arange(70), 1)
    assert totals[:, 0].tolist() == [sum(common) + 20 + i for i in range(50)]


def test_best_rows_do_not_depend_on_their_order():
    rng = np.random.default_rng(6)
    scores, ids = rng.integers(0, 5, (3, 200)), rng.permutation(200)
    best = Best(3, 7)
    for start in range(0, 200, 23):
        part = slice(start, start + 23)
        best.offer(scores[:, part], ids[part], scores[:, part] > 0)
    for query, found in best.frame().groupby("query"):
        expected = sorted((-s, i) for s, i in zip(scores[query], ids))[:7]
        assert list(zip(-found["score"], found["id"])) == expected
