import random
import re

import pytest

from loomwork.llm import secret_scan as s
from loomwork.llm.automaton import Automaton

# Credentials here are made up for the tests.
TEXTS = ["Secret: 'abcdef' é password=short token = x1y2z3w4", "secret=token:abcdefgh token=token=abcdef", "AKIA" + "A1" * 8 + " AKIAAKIA1 xAKIA" + "Z" * 17,
         "0123456789abcdef01234567g" + "f" * 23 + "\n" + "a" * 40, "ghp_" + "a1B2" * 9 + " xoxb-123-abcdefghij", "-----BEGIN RSA PRIVATE KEY-----",
         "eyJab.eyJcd.ef", "AIza" + "x" * 35, "API_KEY\n=abcdefg", "apikey =  =abcdefg", "", None, "ſecret=abcdefgh"]


def test_automaton_agrees_with_a_regex_engine():
    rng = random.Random(5)
    patterns = ["a+b", "(?i:ab|ba)c?d", "[^a\n]{3}a", "a(bc){2,3}a", "d*cb"]
    automaton = Automaton(patterns)
    texts = ["".join(rng.choice("abcdAB\n") for _ in range(rng.choice([0, 3, 12, 200]))).encode() for _ in range(400)]
    for text, bits in zip(texts, automaton.scan(texts).tolist()):
        assert bits == sum(1 << k for k, p in enumerate(patterns) if re.search(p, text.decode()))
    with pytest.raises(ValueError):
        Automaton(["a.b"])


def test_spans_and_masking(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, secrets int, kind string")
    found = {r.doc_id: [tuple(x) for x in r.secrets] for r in s.find_secrets(docs).collect()}
    plain = {i: sorted((x for r in s.RULES for x in s.spans_of(t or "", r)), key=lambda x: x[1]) for i, t in enumerate(TEXTS)}
    assert found == plain
    assert found[0] == [("assign", 0, 15), ("assign", 34, 50)]  # nothing is left of "password=short"
    assert found[1] == [("assign", 22, 40)]  # a match that fails is not tried again inside
    assert found[12] == [] and [len(found[i]) for i in (2, 3, 4)] == [2, 2, 2]
    masked = s.without_secrets(docs)
    assert masked.schema == docs.schema
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == "<assign>' é password=short <assign>" and texts[10] == "" and texts[11] is None and texts[5] == "<private_key>"
    assert s.find_secrets(docs.where("false")).count() == 0


def test_private_keys_are_masked_whole(spark):
    # Keys here are made up for the test.
    lines = ["MIIEow" + "aB3/" * 14 + "+9", "Zx8+" * 16, "q7Q="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C", ""]
    key = "<private_key>"
    cases = {
        "\n".join(["see", begin, *lines, end, "after it"]): f"see\n{key}\nafter it",
        "\r\n".join([begin, *fields, *lines, end, begin, *lines, end]): f"{key}\r\n{key}",
        '{"k": "' + "\\n".join([begin, *lines, end]) + '\\n"}': '{"k": "' + key + '\\n"}',
        " ".join([begin, *lines, end, "on one line"]): f"{key} on one line",
        "\n".join(["> " + x for x in (begin, *lines, end)]): f"> {key}",
        "\n".join([begin, *lines, "", "No last line. More text."]): f"{key}\n\nNo last line. More text.",
        "\n".join([begin, *fields, *lines]): key,
        "\n".join([begin, *lines[:2], "Then text follows."]): f"{key}\nThen text follows.",
        f"A file starts with {begin} and then has the key. It ends with {end}.": f"A file starts with {key} and then has the key. It ends with {end}.",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    assert [r.text for r in s.without_secrets(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_many_secrets_in_one_text(spark):
    # Credentials here are made up for the test.
    text = " ".join(f"token=abcdef{i}" for i in range(100_000))
    row = s.without_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.text == " ".join(["<assign>"] * 100_000)
