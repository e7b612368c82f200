"""The digests of the jobs over whole tables, on rows made up for the tests."""

from hashlib import sha256

from loomwork.llm import periodic_runs, queries


def test_run_digest(spark):
    # "a b" four times and a half, then "x" six times: 9/2 of a period against 6.
    docs = spark.createDataFrame([(1, "a b a b a b a b a\tx x x  x x x end"), (2, "no run"), (3, None)], "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in queries.run_digest(periodic_runs.find_runs(docs)).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got == {1: (2, 9, 6, 1, 6000, digest("0,9,2\n9,6,1\n"), digest("a b x end")),
                   2: (0, None, None, None, None, digest(""), digest("no run")), 3: (0, None, None, None, None, digest(""), digest(""))}


def test_benchmark_hits(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, f"so: {passage.upper()}!"), (2, "nothing here"), (3, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, passage), (10, f"{passage} eleven"), (11, "else")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none = sha256(b"").hexdigest()
    assert {tuple(r) for r in queries.benchmark_hits(spark, str(tmp_path)).collect()} == {
        (1, 11, 10, 2, sha256(b"10,9").hexdigest(), True), (2, 2, 0, 0, none, False), (3, 0, 0, 0, none, False)}
