"""Session histories of complete exchanges; the chat turns are made up for the tests."""

import random

from loomwork.operators import usage

SCHEMA = "conv_id int, turn bigint, role string, text string"


def plain(rows, most, budget):
    out = []
    for conv in {r[0] for r in rows}:
        own = sorted({r for r in rows if r[0] == conv}, key=lambda r: tuple((x is not None, x or 0 if i < 2 else x or "") for i, x in enumerate(r)))
        pairs = [(a, b) for a, b in zip(own, own[1:]) if (a[2], b[2]) == ("user", "assistant") and a[3] is not None and b[3] is not None]
        kept = []
        for a, b in reversed(pairs):
            size = len((a[3] + b[3]).encode())
            if len(kept) == most or sum(k[-1] for k in kept) + size > budget:
                break
            kept.append((a[1], b[1], size))
        out += [(conv, i, *k) for i, k in enumerate(reversed(kept), 1)]
    return sorted(out, key=str)


def test_matches_brute_force_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(usage, "STRETCH", 4)
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([None, *range(60)]), rng.choice(["user", "assistant", "user", "assistant", "system", None]),
             rng.choice([None, "", "ä", "ask", "a longer answer"])) for _ in range(260)]
    rows += rows[:40]
    for most, budget in ((20, 16384), (3, 100), (50, 30), (5, 0)):
        got = usage.session_replay(spark.createDataFrame(rows, SCHEMA), most, budget)
        assert sorted(map(tuple, got.collect()), key=str) == plain(rows, most, budget)


def test_an_exchange_that_does_not_fit_ends_the_history(spark):
    talk = [(1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 3, "user", "c" * 50), (1, 4, "assistant", "d"), (1, 5, "user", "e"), (1, 6, "assistant", "f"),
            (1, 7, "user", "unanswered")]
    got = usage.session_replay(spark.createDataFrame(talk, SCHEMA), 20, 20).collect()
    assert [tuple(r) for r in got] == [(1, 1, 5, 6, 2)]
