import math

import numpy as np

from loomwork.llm import embedding_dedup as e
from tests.llm.test_simhash import plain_groups


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(e, "TILE", 40)  # many blocks
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    x = np.concatenate([centres + rng.normal(size=(30, 24)) * s for s in (0, 0, 0.05, 0.2, 0.25, 0.3)]).astype(np.float32)
    x[7] *= 1e-20  # direction counts, not length
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    got = e.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id int")).collect()
    u = x.astype(float) / np.linalg.norm(x.astype(float) * 1e10, axis=1, keepdims=True) * 1e10
    near = u @ u.T >= 0.95
    root = plain_groups(list(range(len(x))), lambda a, b: near[a, b])
    assert len(got) == len(rows)
    for r in got:
        if r.vec_id < 1000:
            assert (r.n_links, r.component) == (near[r.vec_id].sum() - 1, root[r.vec_id])
        else:
            assert (r.n_links, r.component) == (0, r.vec_id)


def test_rounding_never_hides_a_link():
    rng = np.random.default_rng(2)
    x = e.unit(rng.normal(size=(300, 700)) + rng.normal(size=700) * 4)  # cosines close to the threshold
    pairs = [p for a, b in e.linked_pairs(x, None, 0.94) for p in zip(a.tolist(), b.tolist())]
    want = np.argwhere(np.triu(x @ x.T >= 0.94, 1))
    assert 0 < len(want) < 300 * 299 / 2 and sorted(pairs) == sorted(map(tuple, want.tolist()))


def test_empty_table(spark):
    assert e.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
