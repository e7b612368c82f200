import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from loomwork.llm import attention as a
from loomwork.llm import lm_scoring

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def small_model(ids=50):
    classes = a.frequency_classes(np.arange(ids, 0, -1.0))
    return {k: v.astype(np.float64) for k, v in a.initial(classes).items()}, classes


def test_gradient_is_the_slope_of_the_loss():
    model, classes = small_model()
    rng = np.random.default_rng(1)
    windows, sizes = rng.integers(0, 50, (3, a.CONTEXT + 1)), np.array([a.CONTEXT + 1, 9, 2])
    slopes, ids, _ = a.gradient(model, windows, sizes, classes)
    slopes["ids"] = np.stack([slopes["ids"][ids == i].sum(axis=0) for i in range(50)])
    for name, slope in slopes.items():
        at = tuple(rng.integers(0, n) for n in slope.shape) if name != "ids" else (int(windows[0, 3]), 2)
        ends = []
        for step in (1e-4, -1e-4):
            moved = model | {name: model[name].copy()}
            moved[name][at] += step
            ends.append(a.gradient(moved, windows, sizes, classes)[2])
        assert slope[at] == pytest.approx((ends[0] - ends[1]) / 2e-4, rel=1e-3, abs=1e-7)


def test_each_id_counts_once_and_chances_add_up():
    model, classes = small_model()
    text = np.random.default_rng(2).integers(0, 50, 150)
    for size in (2, 5, 33, 34, 57, 58, 150):
        first = a.log_probabilities(model, [text[:size - 1]], classes)[0] if size > 2 else 0.0
        same = [a.log_probabilities(model, [np.append(text[:size - 1], i)], classes)[0] - first for i in range(50)]
        assert sum(10 ** x for x in same) == pytest.approx(1, rel=1e-4)


def test_training_helps_on_texts_held_out():
    rng, ids = np.random.default_rng(3), 300
    follows = rng.permutation(ids)

    def text():
        out = [2]
        for _ in range(200):
            out.append(int(follows[out[-1]]) if rng.random() < 0.8 else int(rng.integers(ids)))
        return np.array(out)
    texts = [text() for _ in range(400)]
    classes = a.frequency_classes(np.bincount(np.concatenate(texts[:350]), minlength=ids).astype(float))
    cuts = [a.cut(t, a.CONTEXT) for t in texts[:350]]
    start = a.initial(classes)
    model = start
    for _ in range(4):
        model = a.train(model, np.concatenate([w for w, _ in cuts]), np.concatenate([s for _, s in cuts]), classes, 64)
    before, after = (a.log_probabilities(m, texts[350:], classes).sum() / (50 * 200) for m in (start, model))
    assert after > before + 0.4


def test_word_counts_match_a_plain_version(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 5000)
    got = lm_scoring.score_texts(odd_docs, TOKENIZER).collect()
    rows = [(r.doc_id, (r.text or "").encode().lower().split()) for r in odd_docs.collect()]
    out = {k: zlib.crc32(str("" if k is None else k).encode()) % 7 == 2 for k, _ in rows}
    counts = Counter(w for k, words in rows if not out[k] for w in [*words, None])
    n, v, words = sum(counts.values()), len(counts), dict(rows)
    assert len(got) == len(rows)
    for r in got:
        tokens = [*words[r.doc_id], None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(tokens), sum(t in counts for t in tokens), n)
        assert r.unigram_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score < 0
    assert lm_scoring.score_texts(no_docs, TOKENIZER).count() == 0


def test_context_tells_ids_of_a_class_apart():
    classes = a.frequency_classes(np.ones(1000))
    b, d = np.flatnonzero(classes.of == 60)[:2]
    texts = [np.array([2, *pair * 16]) for pair in ([11, b], [12, d])] * 200
    cuts = [a.cut(t, a.CONTEXT) for t in texts]
    model = a.train(a.initial(classes), np.concatenate([w for w, _ in cuts]), np.concatenate([s for _, s in cuts]), classes, 8)
    scores = a.log_probabilities(model, [np.array([2, first, then]) for first in (11, 12) for then in (b, d)], classes)
    assert scores[0] > scores[1] + 0.5 and scores[3] > scores[2] + 0.5


def test_every_training_text_shapes_the_model(spark):
    ids = np.arange(10, 2010).reshape(50, 40)
    texts = spark.createDataFrame([(row.astype("<u2").tobytes(),) for row in ids], "ids binary")
    classes = a.frequency_classes(np.ones(2100))
    moved = (lm_scoring.learn(texts, classes)["ids"] != a.initial(classes)["ids"]).any(axis=1)
    assert moved[10:2010].all() and not moved[2010:].any()
