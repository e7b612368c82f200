import os

import numpy as np
from tokenizers import Tokenizer

from loomwork.llm import packing, subwords

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(monkeypatch):
    texts = ["Don't stop. É ß! 'S it's IT'S", "áb ́c x.y... $$$. w%%%, <|endoftext|> <|ENDOFTEXT|> <|endoftext|>a", "", " \t\x0b\n", "😀😀 ΣΑΣ. 12,5; a1b2!",
             "the\x85cat\xa0sat", "İstanbul. naïve,, ," + "x" * 300, "ends, with. marks; these: ones! again?!", "'" * 5 + "re'll've"]
    plain = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    coder = subwords.WordEncoder(TOKENIZER)
    assert coder.encode(texts) == plain and coder.encode(texts) == plain
    monkeypatch.setattr(subwords, "MOST_WORDS", 20)
    coder = subwords.WordEncoder(TOKENIZER)
    assert [coder.encode([t])[0] for t in texts * 2] == plain * 2


def test_every_id_lies_in_one_place(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    pieces = packing.packed_sequences(odd_docs, TOKENIZER, window=256).toPandas()
    texts = odd_docs.where("doc_id not in (3, 10) and doc_id is not null").collect()  # those appear once
    coder = subwords.encoder(TOKENIZER)
    for r in texts:
        own = pieces[pieces["doc_id"] == r.doc_id].sort_values("start")
        ids = b"".join(own["ids"])
        assert ids == coder.encode([r.text or ""])[0] + np.array([2], "<u4").tobytes()
        assert list(own["start"]) == [0, *np.cumsum(own["length"])[:-1]] and (own["doc_tokens"] == len(ids) // 4).all()
    for _, s in pieces.groupby("sequence_id"):
        s, size = s.sort_values("offset"), s["length"].sum()
        assert list(s["offset"]) == [0, *np.cumsum(s["length"])[:-1]]
        assert size <= 256 and size & (size - 1) == 0  # nothing to pad
    assert packing.packed_sequences(no_docs, TOKENIZER).count() == 0


def test_neighbours_share_words():
    rng = np.random.default_rng(0)
    topics = [rng.integers(k * 100, k * 100 + 60, (20, 50)) for k in range(5)]
    docs = [np.append(t[i], 2).astype("<u4") for i in range(20) for t in topics]
    windows = {}
    for doc, _, size, sequence, _ in packing.pack(docs, 256):
        windows.setdefault(sequence, []).append((doc % 5, size))
    same = sum(max(sum(n for t, n in w if t == k) for k in range(5)) for w in windows.values())
    assert same > 0.75 * sum(map(len, docs))


def test_neighbours_meet_across_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 3000)
    rng = np.random.default_rng(1)
    names = ["volcano", "penguin", "violin", "cathedral", "tomato", "glacier", "submarine", "parliament"]
    plain = "the of and to in is was for on that with as it by at from his an were are".split()
    rows = [(i, " ".join([*rng.choice(plain, 30), *[names[i % 8]] * 4])) for i in range(400)]
    pieces = packing.packed_sequences(spark.createDataFrame(rows, "doc_id int, text string"), TOKENIZER, window=256).toPandas()
    assert pieces["doc_id"].nunique() == 400
    shards = pieces.groupby(pieces["sequence_id"] // 2 ** 32)
    assert len(shards) > 8 and shards["length"].sum().max() * 4 < 3 * 3000
    topics = pieces.assign(topic=pieces["doc_id"] % 8).groupby(["sequence_id", "topic"])["length"].sum()
    assert topics.groupby("sequence_id").max().sum() > 0.8 * pieces["length"].sum()


def test_subwords_of_one_document_dont_hide_its_neighbours():
    docs = [np.array([*range(100, 130), 5, 6]), np.array([*range(200, 230), 7, 8]), np.array([5, 6, 9])]
    assert packing.ShardIndex(docs).neighbours(0, np.array([False, True, True]), 16) == [2]


def test_scores_are_those_of_bm25():
    rng = np.random.default_rng(3)
    docs = [np.minimum(rng.geometric(0.05, rng.integers(1, 80)), 90).astype("<u4") for _ in range(60)]  # few common, many rare terms
    index = packing.ShardIndex(docs)
    assert 0 < len(index.rows) < (index.having > 0).sum()
    mean = np.mean([len(d) for d in docs])
    for seed in range(0, 60, 7):
        want = []
        for d in docs:
            score = 0.0
            for t in set(docs[seed].tolist()):
                n, often = sum(t in x for x in docs), (d == t).sum()
                score += np.log1p((60 - n + 0.5) / (n + 0.5)) * often * 2.2 / (often + 1.2 * (0.25 + 0.75 * len(d) / mean))
            want.append(score)
        assert np.allclose(index.scores(seed), want, rtol=1e-5)


def test_telling_terms_match_counting():
    rng, rarity, counter = np.random.default_rng(4), np.random.default_rng(5).random(50), packing.TermCounter(50)
    for _ in range(100):
        ids = rng.integers(0, 50, rng.integers(1, 40)).astype("<u4")
        weight = {t: rarity[t] * n / (n + packing.K1) for t, n in zip(*(x.tolist() for x in np.unique(ids, return_counts=True)))}
        order = sorted(weight, key=lambda t: -weight[t])
        assert sorted(counter.terms(ids).tolist()) == sorted(weight)
        assert counter.telling(ids, rarity) == (order[0], order[min(1, len(order) - 1)])
