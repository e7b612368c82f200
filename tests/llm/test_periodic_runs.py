import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loomwork.llm import periodic_runs as p


def plain_runs(words):
    """Runs by trying every period at every place."""
    n, best = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in best.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4))
def test_runs_match_brute_force(texts):
    got = p.runs_of([np.array(t, np.int32) for t in texts])
    assert [sorted(map(tuple, r.tolist())) for r in got] == [plain_runs(t) for t in texts]


def test_periodic_texts_match_brute_force():
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        unit = [rng.randrange(50) for _ in range(rng.randrange(1, 30))]
        text = [rng.randrange(50) for _ in range(rng.randrange(40))] + (unit * 9)[:rng.randrange(1, 9 * len(unit))] * rng.choice([1, 1, 4])
        texts.append(text + [rng.randrange(50) for _ in range(rng.randrange(5))])
    got = p.runs_of([np.array(t, np.int32) for t in texts])
    want = [plain_runs(t) for t in texts]
    assert sum(map(len, want)) > 30 and [list(map(tuple, r.tolist())) for r in got] == want


def test_equal_words_at_equal_distances_in_different_texts():
    texts = [np.array([7 if i % 5 == 0 else 100 * t + i for i in range(t, t + 39)], np.int32) for t in range(30)]
    assert all(len(r) == 0 for r in p.runs_of(texts))


def test_agreement_is_exact():
    rng = np.random.default_rng(6)
    text = np.concatenate([rng.integers(0, 2, 300), np.zeros(200, int), np.tile(rng.integers(0, 3, 17), 12), [9]])
    i, j = (v.ravel() for v in np.meshgrid(np.arange(0, len(text), 3), np.arange(1, len(text), 5)))
    i, j = i[i != j], j[i != j]
    got = p.Grammar(text).agreement(i, j)
    for a, b, n in zip(i.tolist(), j.tolist(), got.tolist()):
        m = len(text) - max(a, b)
        differ = np.flatnonzero(text[a:a + m] != text[b:b + m])
        assert n == (differ[0] if len(differ) else m)


def test_odd_texts(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(p, "BATCH_WORDS", 500)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = p.find_runs(odd_docs).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in texts[r.doc_id] or "").split(" ") if w]
        want = plain_runs(words) if len(words) < 2000 else [(0, 3000, 1)] if words[0] == "long" else []
        assert [tuple(x) for x in r.runs] == want and r.collapsed == collapsed(words, want)
    assert p.find_runs(no_docs).count() == 0


def test_one_word_a_hundred_thousand_times():
    runs = p.runs_of([np.zeros(100_000, np.int32)])
    assert runs[0].tolist() == [[0, 100_000, 1]]
