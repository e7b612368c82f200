import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.llm import hard_negatives as h

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, width int"


def plain(rows, chosen):
    """Negatives by sorting all scores of each anchor."""
    out = []
    for a, (va, la) in rows.items():
        if not chosen(a):
            continue
        score = {k: int(np.dot(va, v)) for k, (v, _) in rows.items() if len(v) == len(va)}
        best = lambda keys, n: sorted(keys, key=lambda k: (-score[k], k))[:n]
        for p in best([k for k in score if k != a and rows[k][1] == la], 5):
            near = [k for k in score if rows[k][1] != la and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(a, p, i, k, score[p], score[k]) for i, k in enumerate(best(near, 10), 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(h, "ROWS", 50)
    monkeypatch.setattr(h, "ANCHORS", 20)
    monkeypatch.setattr(h, "STRIP", 7)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 21)) / 5 + rng.normal(size=21) / 6
    x[50:90] = x[50]  # copies: many ties
    x = x.astype(np.float32)
    labels = np.where(rng.random(300) < 0.4, 3, rng.integers(0, 6, 300))
    rows = [(i, v.tolist(), int(l), "x", 1) for i, (v, l) in enumerate(zip(x, labels))]
    odd = [None, [], [None, 1.0], [math.nan] * 21, [math.inf] * 21]
    odd = [(1000 + 5 * i, v, 3, "x", 1) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None, "x", 1), (None, x[0].tolist(), 1, "x", 1)]
    short = [(3000 + i, [1.0, 0.5 * i], i % 2, "x", 1) for i in range(6)]
    got = h.hard_negatives(spark.createDataFrame(rows + odd + short + rows[:3], SCHEMA), F.col("vec_id") % 5 == 0).collect()
    want = plain({r[0]: (np.floor(256 * np.array(r[1], np.float64)).astype(int), r[2]) for r in rows + short}, lambda a: a % 5 == 0)
    assert len(want) > 1000 and sorted(map(tuple, got)) == want


@pytest.mark.parametrize("top", [1, 127, 128, 40_000])
def test_scores_are_exact(top):
    rng = np.random.default_rng(top)
    a, b = rng.integers(-top, top + 1, (5, 13)), rng.integers(-top, top + 1, (9, 13))
    a[0], b[0] = -top, -top
    codes = h.bit_planes(b, 1 + top.bit_length())
    assert (h.inner_products(h.subset_sums(a, np.int64), codes) == a @ b.T).all()


def test_empty_and_too_large(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert h.hard_negatives(none, F.col("vec_id") % 5 == 0).count() == 0
    large = spark.createDataFrame([(1, [1e30], 1, "x", 1)], SCHEMA)
    with pytest.raises(OverflowError):
        h.hard_negatives(large, F.lit(True))
