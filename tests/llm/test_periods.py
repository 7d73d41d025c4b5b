"""Periodic runs against a search of all stretches and periods."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.periods import collapse_runs, tile_runs, word_ids


def slow_runs(words):
    """Every stretch of equal words one period apart, by period; those with a smaller period are left out."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, q, e - s) for (s, e), q in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=9), st.integers(1, 9)), max_size=8))
def test_tiles(parts):
    texts = ["".join(p * n for p, n in parts), "".join(p for p, _ in parts), "aaaaaaa"]
    ids, begins = word_ids([" ".join(t).encode() for t in texts])
    runs = tile_runs(ids, len(ids)).tolist()
    for text, begin in zip(texts, begins.tolist(), strict=True):
        own = [(s - begin, q, e - s) for s, e, q in runs if begin <= s < begin + len(text)]
        assert sorted(own) == slow_runs(text)


@pytest.mark.parametrize("tile", [64, 1 << 14])
def test_documents(spark, tile):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(2000)}"
    texts = [None, "", "  \n", "no no no no no no", "é x " * 7, "a b c", "a b c"]
    for period in (1, 2, 3, 7, 31, 64, 200):
        unit = [word() for _ in range(period)]
        texts.append(" ".join([word() for _ in range(100)] + unit * 9 + unit[:period // 2] + [word() for _ in range(90)] + unit * 5))
    texts.append("one " * 3000)
    docs = spark.createDataFrame([(None if i == 8 else min(i, 5), t, "own") for i, t in enumerate(texts)], "doc_id long, text string, period string")
    rows = collapse_runs(docs, tile=tile).collect()
    assert len(rows) == len(texts) and {r.period for r in rows} == {"own"}
    for r in rows:
        words = (r.text or "").encode().split()
        want = slow_runs(words)
        assert [tuple(x) for x in r.runs] == want
        dropped = {i for s, q, n in want for i in range(s + q, s + n)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(docs.limit(0), tile=tile).count() == 0


def test_one_word_many_times():
    assert tile_runs(np.zeros(300_000, np.int64), 300_000).tolist() == [[0, 300_000, 1]]
