import random

import xxhash

from loomwork.llm import simhash
from loomwork.llm.components import connected_components


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {n: top(n) for n in nodes}


def test_every_pair_within_the_radius_meets(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(40):
        x = rng.getrandbits(64)
        prints |= {x} | {x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(12)}
    want = {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3 and simhash._signed(a) < simhash._signed(b)}
    table = spark.createDataFrame([(simhash._signed(x),) for x in prints], "fp bigint")
    for crowded in (1000, 2):  # also with every bucket divided again
        got = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(table, 3, crowded).collect()]
        assert len(got) == len(want) and set(got) == want


def test_groups_match_a_plain_version(odd_docs, no_docs):
    got = simhash.near_duplicate_groups(odd_docs).toPandas()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    prints = {k: plain_print(t) for k, t in texts.items()}
    root = plain_groups([k for k in prints if k is not None], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(got) == odd_docs.count()
    for r in got.dropna().itertuples():
        assert (r.fingerprint % 2**64, r.group) == (prints[r.doc_id], root[r.doc_id])
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(root.values()))
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(200, 200), (None, 3), (7, 8), (8, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{k: 100 for k in range(101, 140)}} | {k: v for k, v in got.items() if k == v}
