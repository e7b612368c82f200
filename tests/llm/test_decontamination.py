import random

from loomwork.llm import decontamination as d
from loomwork.llm.license_scan import words_of


def plain(text, items):
    """Hit words and items by comparing every window with every place."""
    words, hit, found = words_of(text), set(), set()
    for item, wording in items:
        own = words_of(wording)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def made_up(seed=3):
    """Random words with passages of the items planted at random places, some cut to nine words."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([10, 14, 40])))) for i in range(30)]
    items += [(7, items[7][1]), (40, items[3][1]), (None, " ".join(text(12))), (41, "three short words"), (42, "Ünique"), (43, None), (44, "..."), (45, "a a a a a a a a a a a")]
    docs = [None, "", "!!", "three, SHORT\nwords; three short words", "x ünique y", "Ünique", "a " * 30]
    for _ in range(150):
        own = text(rng.randrange(0, 80))
        for _ in range(rng.randrange(3)):
            passage = words_of(rng.choice(items)[1])
            start = rng.randrange(len(passage) + 1)
            at = rng.randrange(len(own) + 1)
            own[at:at] = [w.decode().upper() for w in passage[start:start + rng.choice([9, 10, 11, 50])]]
        docs.append(rng.choice([" ", ", ", "\n"]).join(own))
    return docs + docs[20:40], items


def check(spark, docs, items):
    left = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], "doc_id bigint, text string, window string, row int")
    right = spark.createDataFrame([(*row, "x") for row in items], "item_id bigint, text string, mark string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in d.find_benchmark_text(left, right).collect()}
    assert got == {i: plain(t, items) for i, t in enumerate(docs)}


def test_finds_what_brute_force_finds(spark):
    docs, items = made_up()
    check(spark, docs, items)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(d, "FILTER_BITS", 64)
    docs, items = made_up(4)
    check(spark, docs[:60], items)


def test_every_ten_shared_words_share_a_fingerprint():
    rng = random.Random(1)
    hashes = d._WordHashes()
    shared = [b"s%d" % rng.randrange(5) for _ in range(10)]
    for _ in range(200):
        texts = [[b"%d" % rng.randrange(9) for _ in range(rng.randrange(9))] + shared + [b"e%d" % rng.randrange(9)] * 3 for _ in range(2)]
        a, b = (set(d.fingerprints(hashes.of(t), 10).tolist()) for t in texts)
        assert a & b


def test_long_and_empty(spark, no_docs):
    check(spark, ["w " * 50_000 + "one two three four five six seven eight nine ten" + " v" * 50_000],
          [(1, "One two three. Four five six seven eight nine ten!")])
    items = spark.createDataFrame([(1, "some text")], "item_id bigint, text string")
    assert d.find_benchmark_text(no_docs, items).count() == 0
    got = d.find_benchmark_text(no_docs.sparkSession.createDataFrame([(1, "some text")], "doc_id bigint, text string"), items.where("false")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 0, [])]
