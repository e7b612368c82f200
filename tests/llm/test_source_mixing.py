import pytest

from loomwork.llm import source_mixing as m


def plain_targets(sizes):
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    target, full, left = {}, set(), 1.5 * sum(sizes.values())
    while True:
        rest = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes if s not in full}
        above = {s for s, t in rest.items() if t > 2 * sizes[s]}
        if not above:
            return target | rest
        for s in above:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        full |= above


def test_targets_and_copies(spark, odd_docs, no_docs):
    rows = [(i, "w " * (1 + i * 37 % 400), f"s{i * i % 7}" if i % 10 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = m.mix(docs).toPandas()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = plain_targets(sizes)
    got["taken"] = got["copies"] * got["size"]
    assert len(got) == 3000 and got["copies"].between(0, 2).all()
    for source, part in got.groupby(got["source"].fillna("null")):
        source = None if source == "null" else source
        assert part["target"].iloc[0] == pytest.approx(want[source]) and part["source_size"].iloc[0] == sizes[source]
        assert part["taken"].sum() == pytest.approx(want[source], abs=800)
    again = m.mix(docs.repartition(5)).toPandas().sort_values("doc_id")["copies"]
    assert list(again) == list(got.sort_values("doc_id")["copies"])
    mixed = m.mixed_documents(docs)
    assert mixed.schema == docs.schema and mixed.count() == got["copies"].sum()
    assert m.mix(odd_docs).count() == odd_docs.count() and m.mix(no_docs).count() == 0


def test_large_sources_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(m, "RANKED_TOGETHER", 50)
    docs = spark.createDataFrame([(i, "w " * (i % 90), "ab"[i % 2]) for i in range(2000)], "doc_id bigint, text string, source string")
    for r in m.mix(docs).groupBy("source", "target", "source_size").agg({"copies": "sum", "*": "count"}).collect():
        assert abs(r["sum(copies)"] / r["count(1)"] - r["target"] / r["source_size"]) < 0.02
