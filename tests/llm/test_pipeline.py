import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, odd_docs):
    # Texts and the credential are made up for the test.
    body = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{body} {i} end{i * 3} tail{i * 7} token=abcdef{i}", "en", "ab"[i % 2], 0) for i in range(30)]
    rows += [(100, rows[0][1], "en", "a", 0), (101, "too short", "en", "b", 0), (102, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").persist()
        sizes.append(docs.count())
        if name != "packing":
            assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in before.schema]
        if name == "secrets":
            assert all(r.text.endswith("<assign>") and r.n_chars == len(r.text) for r in docs.collect())
    assert sizes[0] == 31 and sizes[1] == sizes[2] <= 30
    ids = {r.doc_id for r in docs.collect()}
    assert ids and ids <= set(range(30))
