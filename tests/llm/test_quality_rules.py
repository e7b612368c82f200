import re

from loomwork.llm import quality_rules as q

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered.update(i + k for i in at for k in range(8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_version(odd_docs):
    got = q.quality_report(odd_docs).toPandas()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    for r in got.itertuples():
        want = plain_counts(texts[None if r.doc_id != r.doc_id else r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_usual_rows_stay(spark):
    usual = [(i, " ".join(f"word{i * 7 + k}" for k in range(60 + i % 5)) + ".", "en", "s") for i in range(80)]
    junk = [(1000, " ".join(f"wo%%%rd{k}&&&" for k in range(60)), "en", "s")]
    got = {r.doc_id: r.kept for r in q.quality_report(spark.createDataFrame(usual + junk, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not got.pop(1000) and all(got.values())


def test_kept_documents_keep_their_columns(odd_docs, no_docs):
    kept = q.keep_good(odd_docs)
    assert kept.schema == odd_docs.schema
    wanted = sorted(r.doc_id for r in q.quality_report(odd_docs).where("kept and doc_id is not null").collect())
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == wanted and wanted
    assert q.quality_report(no_docs).count() == 0 and q.keep_good(no_docs).count() == 0
