"""Similar documents and lines are found exactly as comparing all pairs finds them."""

import itertools
import random

import numpy as np
import pytest

from opsight.llm import shingles
from opsight.llm.components import components
from opsight.llm.jaccard_join import first_of_each_group, similar_documents
from opsight.llm.line_dedup import remove_repeated_lines


def shingle_set(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def similar(x, y):
    return bool(x & y) and 100 * len(x & y) >= 80 * len(x | y)


def groups_of(texts):
    sets, first = {k: shingle_set(t) for k, t in texts.items()}, {k: k for k in texts}
    pairs = [(a, b) for a, b in itertools.combinations(sorted(texts), 2) if similar(sets[a], sets[b])]
    for _ in texts:
        for a, b in pairs:
            first[a] = first[b] = min(first[a], first[b])
    return {k: (len(sets[k]), first[k]) for k in texts}


def corpus(seed, n, sizes):
    """Invented texts: copies with some words changed, around a few originals."""
    rng = random.Random(seed)
    word = lambda: f"v{rng.randrange(3000)}"
    originals = [[word() for _ in range(rng.choice(sizes))] for _ in range(6)]
    texts = {}
    for k in range(n):
        words = list(rng.choice(originals)) if rng.random() < 0.8 else [word() for _ in range(rng.choice(sizes))]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = word()
        texts[3 * k + 1] = " ".join(words)
    return texts


@pytest.mark.parametrize(("sizes", "tile", "group"), [((60, 120), 2000, 64), ((60, 120), 7, 3), ((1, 4, 5, 9, 14, 30), 2000, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, sizes, tile, group):
    monkeypatch.setattr(shingles, "TILE", tile)
    monkeypatch.setattr(shingles, "GROUP", group)
    texts = corpus(len(sizes) + tile, 120, sizes) | {900: None, 901: "", 902: "  \n", 903: "Only Two", 904: "only two"}
    rows = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_of(texts)


def test_sketches_bound_the_difference_of_sets():
    rng = np.random.default_rng(3)
    for size in (1, 40, 300, 3000):
        shared, own = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (size, 2 * size))
        for n_own in (0, size // 8, size, 2 * size):
            sets = [shared, np.append(shared, own[:n_own])]
            item = np.repeat([0, 1], [len(s) for s in sets])
            least = shingles.least_difference(*shingles.sketches(np.concatenate(sets), item, np.array([len(s) for s in sets])))
            assert n_own / 2 - 20 <= least <= n_own


@pytest.mark.parametrize("by_line", [False, True])
def test_texts_that_only_share_a_passage_are_not_compared(spark, by_line):
    passage = " ".join(f"p{k}" for k in range(30))
    texts = {k: passage + " " + " ".join(f"own{k}x{n}" for n in range(60)) for k in (1, 2)}
    texts[3] = texts[1] + " more"
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    pairs = [((a, 0), (b, 0), False, True, True, a == 2) for a, b in ((1, 2), (2, 3), (1, 3))]
    node = "struct<id: long, line: int>"
    edges = spark.createDataFrame(pairs, f"a {node}, b {node}, equal boolean, likely boolean, first boolean, large boolean")
    left = shingles.narrowed(edges, rows, by_line, 80).collect()
    assert sorted((r.a.id, r.b.id, r.likely, r.first, r.large) for r in left) == [(1, 3, True, True, False), (2, 3, False, False, True)]


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame(
        [(5, words, "a"), (2, words + " more", None), (9, "other", "c"), (None, words, "d")], "doc_id long, text string, id string"
    )
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.id) for r in kept.collect()) == [(2, None), (9, "c")]


def test_missing_ids_name_no_group(spark):
    words = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(5, words), (2, words), (None, words), (9, "other")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == {5: 2, 2: 2, None: 2, 9: 9}


@pytest.mark.parametrize("group", [64, 3])
def test_lines_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(shingles, "TILE", 5)
    monkeypatch.setattr(shingles, "GROUP", group)
    rng = random.Random(4)
    pool = list(corpus(5, 60, (1, 3, 12, 40)).values()) + ["", " "]
    docs = {k: "\n".join(rng.choice(pool) for _ in range(rng.randrange(6))) for k in range(50)} | {70: None}
    seen, expected = [], {}
    for k in sorted(docs):
        kept = []
        for line in (docs[k] or "").split("\n"):
            found = shingle_set(line)
            if not any(similar(found, other) for other in seen):
                kept.append(line)
            seen.append(found)
        expected[k] = "\n".join(kept)
    rows = remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected


def test_lines_at_a_lower_percent(spark):
    shared = " ".join(f"s{k}" for k in range(30))
    rows = [(k, " ".join(f"own{k}x{n}" for n in range(10)) + " " + shared) for k in range(3)]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), percent=50).collect()
    assert {r.doc_id: r.n_removed for r in out} == {0: 0, 1: 1, 2: 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, line int")
    assert similar_documents(empty).collect() == []
    assert remove_repeated_lines(empty).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(50, 60), (60, 50), (70, 70), (80, None)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(41)} | {50: 50, 60: 50}


def test_pairs_are_narrowed_with_one_python_step_for_each_task(spark, capsys):
    rows = spark.createDataFrame([(k, "six words of a made-up text") for k in range(3)], "id long, text string")
    end = "struct<id: long, line: int>"
    edges = spark.createDataFrame(
        [((0, 0), (1, 0), False, True, True, False)], f"a {end}, b {end}, " + ", ".join(f"{kind} boolean" for kind in shingles.KINDS)
    )
    found = shingles.narrowed(edges, rows, by_line=False, percent=80)
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert found.collect() == edges.collect()
