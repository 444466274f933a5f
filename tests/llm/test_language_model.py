"""Frequencies match a plain count, and the model predicts held-out texts better than they do."""

import math
import random
import zlib
from collections import Counter

import pytest

from opsight.llm.language_model import score_texts


def test_scores(spark):
    rng = random.Random(1)
    # Two invented languages whose words end differently.
    languages = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("ing", "eux")]
    texts = {k: " ".join(rng.choices(languages[k % 2], k=rng.randint(20, 60))) for k in range(300)}
    texts |= {300: None, 301: "", 302: "Never Seen", 303: "BAING\tbaing"}
    rows = score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    split = {k: [*(t or "").lower().split(), None] for k, t in texts.items()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    counts = Counter(w for k, words in split.items() if not held[k] for w in words)
    n = sum(counts.values())
    gain = 0
    assert len(rows) == len(texts)
    for r in rows:
        words = split[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), n)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(base)
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 0.2 * sum(r.n_tokens for r in rows if r.held_out)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
