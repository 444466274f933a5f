"""Passages that repeat are removed exactly as a word-by-word search finds them."""

import random

import pytest

from opsight.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, id string, chunk string"


def brute_force(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted((d, t or "") for d, t in docs):
        words = text.encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            passage = tuple(words[at : at + window])
            if passage in seen:
                gone.update(range(at, at + window))
            seen.add(passage)
        out[doc_id] = (b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone))
    return out


def run(spark, docs, window):
    rows = remove_repeats(spark.createDataFrame([(d, t, "x", None) for d, t in docs], SCHEMA), window=window).collect()
    return {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows}


@pytest.mark.parametrize(("window", "words"), [(20, 4000), (5, 400), (20, 2)])
def test_matches_brute_force(spark, window, words):
    rng = random.Random(window + words)
    vocabulary = [f"w{k}" for k in range(words)]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(window - 2, 3 * window))] for _ in range(6)]
    docs = []
    for doc_id in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(shared) if rng.random() < 0.5 else rng.choices(vocabulary, k=rng.randint(1, 50))
        docs.append((doc_id * 7 - 20, rng.choice([" ", "\n", "\t  "]).join(parts)))
    assert run(spark, docs, window) == brute_force(docs, window)


def test_odd_rows(spark):
    passage = " ".join(f"p{k}" for k in range(25))
    docs = [(1, None), (2, ""), (3, "one"), (4, passage), (5, passage + " end"), (6, "a " * 60)]
    found = run(spark, docs, 20)
    assert found == brute_force(docs, 20)
    assert found[5] == ("end", 26, 25)


def test_missing_id_and_repeated_row(spark):
    passage = " ".join(f"p{k}" for k in range(25))
    rows = remove_repeats(spark.createDataFrame([(None, passage), (9, passage), (9, passage)], "doc_id long, text string"))
    assert sorted((r.doc_id is None, r.n_removed) for r in rows.collect()) == [(False, 25), (False, 25), (True, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
