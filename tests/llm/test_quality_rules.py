"""Text statistics against a plain version, and outliers against searches over many halves."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from opsight.llm.quality_rules import FEATURES, judge, site_shapes, with_statistics


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_statistics_match_a_plain_version(spark):
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("ab é\n\t\x0b\x0c\r\x85 #|🙂"), 400, p=[0.2, 0.2, 0.2, *[0.4 / 11] * 11])) for _ in range(60)]
    texts += [None, "", " ", "a", "a b", "a b c", "a a a a", "a b c\na b c\n\n \n \na b c ", "word " * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in with_statistics(df).drop("text").collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def smallest_determinant(x, floors):
    """The smallest determinant that steps from many random halves reach."""
    rng, least = np.random.default_rng(0), np.inf
    for _ in range(60):
        half = rng.permutation(len(x))[: len(x) // 2]
        for _ in range(10):
            cov = np.cov(x[half].T, bias=True) + np.diag(floors**2)
            away = x - x[half].mean(0)
            half = np.argsort(np.einsum("ij,ij->i", away @ np.linalg.inv(cov), away))[: len(x) // 2]
        least = min(least, np.linalg.det(np.cov(x[half].T, bias=True) + np.diag(floors**2)))
    return least


def test_shape_is_nearly_the_tightest_half(spark):
    rng = np.random.default_rng(2)
    clean = rng.standard_normal((700, 4)) @ rng.standard_normal((4, 4))
    x = np.concatenate([clean, rng.standard_normal((300, 4)) + 25])
    points = spark.createDataFrame([("s", *row) for row in x.tolist()], ["site", *FEATURES])
    shape = site_shapes(points).first()
    determinant = np.prod([shape[f"root_{i}_{i}"] for i in range(4)]) ** 2
    assert determinant < 1.2 * smallest_determinant(x, np.array([least for _, least in FEATURES.values()]))
    assert np.allclose([shape[f"centre_{name}"] for name in FEATURES], clean.mean(0), atol=0.5)


def test_junk_is_rejected_even_where_a_third_is_junk(spark):
    rng = np.random.default_rng(3)
    words = ["stone", "river", "of", "light", "morning", "the", "walks", "under", "green", "and"] + [f"verb{c}" for c in "abcdefghij"]
    rows = []
    for i in range(300):
        text = rng.choice(words, 200).tolist()
        if i % 3 == 0:
            text[::4] = ["|$#&*%"] * 50  # made-up junk
        rows.append((i, " ".join(text), "en", "one" if i < 240 else None, "x"))
    odd = [(None, None, None, None, "x"), (7, "short", "en", "one", "x"), (8, "a b c " * 40, "de", "two", "x"), (400, rows[1][1], "fr", "tiny", "x")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, distance string")
    got = judge(df).collect()
    assert len(got) == len(rows) + len(odd)
    assert sorted(r.doc_id for r in got if r.kept) == [i for i in range(300) if i % 3] + [400]
    assert {r.doc_id for r in got if r.base_failed} == {None, 7, 8}
    assert judge(df.limit(0)).collect() == []
