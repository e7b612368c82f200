import random
import re

from loomwork.llm import license_scan as n

TEXTS = [None, "", "The MIT License. mit licenses MIT-license", "GNU General Public License\n(general public license)", "license mit apache",
         "Some words first. Licensed under the Apache License, Version 2.0. More.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
         "Hereby permission is granted free of charge", "é " * 2000 + "Released under the MIT License", "mit" + "x license",
         "x " + n.TEMPLATES[1][1].replace("Software", "Work", 1) + " y", n.TEMPLATES[1][1].replace("restriction", "fee")]


def test_phrases_and_notices(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, score int")
    got = {r.doc_id: r for r in n.find_licences(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        starts = [k for k in range(len(words)) for p in n.PHRASES if words[k:k + len(p.split())] == p.split()]
        assert (got[i].n_words, got[i].n_places) == (len(words), len(starts))
        assert (got[i].first_word, got[i].last_word) == (min(starts, default=None), max(starts, default=None))
    labels = [got[i].labels for i in range(len(TEXTS))]
    assert labels == [[], [], ["mit"], ["gpl"], [], ["apache", "apache-2.0"], ["cc-by-nc-4.0"], ["cc-by-4.0"], [], ["mit"], [], ["mit"], []]
    assert got[9].score == 1 and 0.8 <= got[11].score < 1
    assert n.find_licences(odd_docs).count() == odd_docs.count() and n.find_licences(no_docs).count() == 0


def test_added_and_missing_words_keep_a_notice():
    index = n.LicenceIndex(n.TEMPLATES, {}, 1)
    isc, mit = n.TEMPLATES[10][1], n.TEMPLATES[1][1]
    for wording, label in ((isc.replace("and/or", "and"), "isc"), (isc.replace("software", "fine software"), "isc"), (mit.replace("a copy of ", ""), "mit")):
        labels, score = index.match(n.words_of("Some text. " + wording + ". More text."))
        assert labels == [label] and 0.8 <= score <= 1
    assert index.match(n.words_of(" ".join(reversed(isc.split())) + " with or without fee")) == ([], 0.0)


def test_words_in_order_match_a_plain_version():
    rng = random.Random(4)
    for _ in range(300):
        own, text = ([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        start = rng.randint(-3, 3)
        table = [[0] * (len(text) + 1) for _ in range(len(own) + 1)]
        for i, word in enumerate(own):
            for j, other in enumerate(text):
                same = word == other and abs(j - start - i) <= n.SHIFT
                table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + same)
        assert n._in_order(own, text, start) == table[-1][-1]
