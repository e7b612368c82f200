import random
import re

from loomwork.llm import personal_data as p

# Personal data here is made up for the tests.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), k, m.end(), kind))
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_base_spans_match_a_plain_version(spark, odd_docs, no_docs):
    rng = random.Random(4)
    parts = ["a.b@c.de", "_x@y.z", "@", ".", "é", "😀", " ", "\n", "+", "-", "(", ")", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1",
             "007.1.2.3", "+49 (171) 234-5678", "12", "7", "mail", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(600)]
    texts += ["a" * 50_000, "1 " * 30_000, "a.b_c%" * 5000 + "@x.y", "1." * 9000, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, found string")
    got = {r.doc_id: [tuple(s)[:3] for s in r.spans if s.kind in p.BASE] for r in p.find_personal_data(docs).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert p.find_personal_data(odd_docs).count() == odd_docs.count() and p.find_personal_data(no_docs).count() == 0


def test_votes_settle_what_format_leaves_open(spark):
    rng = random.Random(8)
    number = "%03d-%02d-%04d"
    texts = [f"my ssn {number % (rng.randint(1, 600), rng.randint(1, 99), rng.randint(1, 9999))} is here" for _ in range(60)]
    texts += [f"part x9{number % (666, rng.randint(1, 99), rng.randint(1, 9999))}b of the list" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id for r in p.find_personal_data(docs).collect() if any(s.kind == "id_number" for s in r.spans)}
    assert len(found & set(range(60))) >= 57 and len(found & set(range(60, 120))) <= 3


def test_very_many_matches_in_one_text(spark):
    # Addresses here are made up for the test.
    text = " ".join(f"10.0.{i % 256}.{i % 7}" for i in range(100_000))
    spans = p.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().spans
    assert len(spans) == 100_000 and all(text[s.start:s.end].startswith("10.0.") and text[s.end:s.end + 1] in ("", " ") for s in spans[::997])
