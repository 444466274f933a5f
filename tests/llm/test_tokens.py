"""Token counts and packed ids equal those of the tokenizer library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from opsight.llm.packing import packed_documents, packing_plan
from opsight.llm.token_counts import PrefixCounter, count_tokens, longest_prefix, prefix_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")

TEXTS = [
    None, "", " ", "One word", "It's 12,000  tokens!!\n\n  Don't  stop", "naïve Éèon ciónrr ÜBER İstanbul ΣΑΣ", "été   x　y",
    "a<|endoftext|>b <|startoftext|> c<|ENDOFTEXT|>", "日本語のテキスト 🙂🙂 …“quoted”", "thatanonenand " * 900, "x" * 5000, "\x00\x1c\x85 tab\tend",
]


def words(seed, n):
    rng = random.Random(seed)
    parts = "th er on an re he in ed nd ha at en es or nt ea ti to it st ing tion ß é ção '".split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(60)) for _ in range(n)]


def test_counts_match_the_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = TEXTS + words(1, 60)
    library = Tokenizer.from_file(path)
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    expected = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in rows)


def test_every_prefix_matches_the_library():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), PrefixCounter(path)
    for text in [t for t in words(2, 4) + ["don't 12ab!!c", "über naïve"]]:
        steps = counter.increments(text)
        counts = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert [prefix_tokens(steps, k) for k in range(len(text) + 1)] == counts
        assert longest_prefix(steps, 7) == max(k for k, n in enumerate(counts) if n <= 7)


def test_packed_ids_round_trip(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = TEXTS + words(3, 150)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, length int, offset int")
    rows = packed_documents(docs, path).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = []
        for number, (piece, start, part) in enumerate(sorted(pieces[k])):
            assert (piece, start) == (number, len(ids)) and (number == 0 or len(part) == 1024)
            ids += part
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 1024 + 1


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 1024])
    counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(0, 60))}
    sequences, placed = {}, []
    for length, first, last, sequence, copies, offset in packing_plan(counts, capacity):
        for rank in range(first, last + 1):
            number, copy = divmod(rank - first, copies)
            sequences.setdefault(sequence + number, []).append((offset + copy * length, length))
            placed.append((length, rank))
    assert sorted(placed) == sorted((length, k) for length, n in counts.items() for k in range(n))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_large_pieces_are_matched_in_pairs():
    plan = packing_plan({600: 2, 424: 2, 500: 2}, 1024)
    assert max(row[3] + (row[2] - row[1]) // row[4] for row in plan) + 1 == 3
