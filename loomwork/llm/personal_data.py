"""Personal data by weak supervision, as DataFrame expressions.

Patterns propose spans. Independent labelers then vote on each: the format
check of its kind, a gazetteer of known prefixes and endings, cue words before
it, and whether it stands alone. Nobody has to label a text:
expectation-maximisation over the vote counts finds how reliable each labeler
is, and the labels that follow train a small classifier for the spans whose
format alone doesn't settle the matter.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.common import bind, staged

#: Kinds whose format decides, in the order of equal starts. A look-behind lets
#: a run of letters be tried once, and possessive repeats keep the stack flat.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds whose shape other things share; the classifier decides.
OPEN = {
    "written_email": r"[A-Za-z0-9._-]{2,40}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{2,40}\x20?[\[(]\x20?dot\x20?[\])]\x20?[a-z]{2,6}",
    "local_phone": r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
    "id_number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?",
}
KINDS = [*BASE, *OPEN]
#: Words that announce personal data, and beginnings or endings that kinds are known by.
CUES = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|call|mobile|fax|card|visa|iban|account|ssn|social security|address|ip)\b"
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|de|fr|es|uk|io|info)$",
    "written_email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk|io|info)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", "phone": r"^\+(?:1|3[0-9]|4[0-9]|[25-9])",
    "local_phone": r"^\(?[2-9]", "id_number": r"^(?!000|666|9)", "iban": r"^(?:DE|FR|ES|IT|NL|GB|AT|BE|CH|PL)",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.)",
}
SPAN = "struct<kind:string,start:int,end:int,format:int,known:int,cue:int,alone:int,digits:int>"
VOTES = ("format", "known", "cue", "alone")


def _format_holds(kind: str, value: Column, digits: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return ~value.rlike(r"([0-9])\1{6}") if kind in OPEN else F.lit(True)


#: Matches whose places are added up one by one; longer lists are added up by blocks.
BLOCK = 256


def _ends(lengths: Column) -> Column:
    """The running sum of an array of lengths.

    Appending to an array copies it, so the sums are taken within blocks and
    over the blocks' totals: a text with very many matches stays cheap.
    """
    def running(values: Column) -> Column:
        none = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, none, lambda a, x: F.struct(
            (a["sum"] + x).alias("sum"), F.array_append(a["all"], a["sum"] + x).alias("all")), lambda a: a["all"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), lambda i: running(F.slice(lengths, i * BLOCK + 1, BLOCK)))
    return bind(blocks, lambda b: bind(running(F.transform(b, lambda x: F.element_at(x, -1))), lambda before: F.flatten(
        F.transform(b, lambda x, i: F.transform(x, lambda y: y + F.coalesce(F.get(before, i - 1), F.lit(0)))))))


def _spans(body: Column, kind: str, pattern: str) -> Column:
    """The matches of one pattern with their places and votes.

    Spark returns matches without places, so these come from the lengths of
    the matches and of the text between them. What surrounds a match is cut
    from its neighbours too, never from the whole text.
    """
    def placed(found: Column, gaps: Column) -> Column:
        ends = _ends(F.transform(found, lambda v, i: F.length(F.get(gaps, i)) + F.length(v)))
        each = lambda ends: F.transform(found, lambda v, i: span(
            v, F.get(ends, i), F.right(F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(gaps, i)), F.lit(40)), F.left(F.get(gaps, i + 1), F.lit(1))))
        return F.filter(bind(ends, each), lambda s: (s["format"] == 1) | F.lit(kind in OPEN))

    def span(value: Column, end: Column, before: Column, after: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        joined = before.rlike("[A-Za-z0-9]$") | after.rlike("[A-Za-z0-9]")
        votes = (_format_holds(kind, value, digits), value.rlike(KNOWN[kind]), before.rlike(CUES), ~joined)
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"),
                        *[v.cast("int").alias(n) for n, v in zip(VOTES, votes)], F.length(digits).alias("digits")).cast(SPAN)

    return bind(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) > 0, bind(F.split(body, pattern, -1), lambda gaps: placed(found, gaps))).otherwise(F.array().cast(f"array<{SPAN}>")))


def candidates(docs: DataFrame, text: str = "text", name: str = "found") -> DataFrame:
    """``docs`` with the spans that patterns propose in an array ``name``, the text dropped."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    may = {k: F.contains(body, F.lit("@")) if k == "email" else F.contains(body, F.lit("+")) if k == "phone" else F.lit(True) for k in KINDS}
    empty = F.array().cast(f"array<{SPAN}>")
    every = F.concat(*[F.when(may[k], _spans(body, k, p)).otherwise(empty) for k, p in (BASE | OPEN).items()])
    return docs.withColumn(name, every).drop(text)


def reliabilities(counts: dict[tuple, int], rounds: int = 60) -> dict[tuple, float]:
    """Probability that a span is personal data, for each kind and vote pattern.

    ``counts`` has the number of spans for each (kind, *votes). Labelers err
    independently of each other given the truth; each has a rate of yes votes
    for true and for false spans, and each kind a share of true ones.
    """
    n = len(VOTES)
    hit, miss, share = [0.8] * n, [0.3] * n, defaultdict(lambda: 0.5)
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for key in counts:
            yes, no = share[key[0]], 1 - share[key[0]]
            for j, vote in enumerate(key[1:]):
                yes *= hit[j] if vote else 1 - hit[j]
                no *= miss[j] if vote else 1 - miss[j]
            belief[key] = yes / (yes + no)
        total = sum(counts.values())
        true = sum(counts[k] * b for k, b in belief.items())
        for j in range(n):  # one added span of each sort keeps rates off 0 and 1
            hit[j] = (0.8 + sum(counts[k] * b for k, b in belief.items() if k[1 + j])) / (1 + true)
            miss[j] = (0.3 + sum(counts[k] * (1 - b) for k, b in belief.items() if k[1 + j])) / (1 + total - true)
        for kind in {k[0] for k in counts}:
            own = [k for k in counts if k[0] == kind]
            share[kind] = (1 + sum(counts[k] * belief[k] for k in own)) / (2 + sum(counts[k] for k in own))
    return belief


def _features(key: tuple) -> list[str]:
    """``key``: kind, votes, number of digits."""
    return ["any", key[0], *[f"{v}{x}" for v, x in zip(VOTES, key[1:-1])], f"digits{min(key[-1] // 4, 5)}"]


def train_classifier(counts: dict[tuple, int], belief: dict[tuple, float], steps: int = 300) -> dict[str, float]:
    """Logistic regression on the estimated labels; ``counts`` also tells spans apart by digits."""
    weights: dict[str, float] = defaultdict(float)
    total = sum(counts.values()) or 1
    for _ in range(steps):
        slope: dict[str, float] = defaultdict(float)
        for key, n in counts.items():
            score = 1 / (1 + math.exp(-sum(weights[f] for f in _features(key))))
            for f in _features(key):
                slope[f] += n * (belief[key[:-1]] - score) / total
        for f, s in slope.items():
            weights[f] += 2.0 * s - 0.001 * weights[f]
    return dict(weights)


def _score(s: Column, weights: dict[str, float]) -> Column:
    """The classifier's probability for a span, as an expression."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map(F.lit(""), F.lit(0.0))
    names = [F.lit("any"), s["kind"], *[F.concat(F.lit(v), s[v]) for v in VOTES], F.concat(F.lit("digits"), F.least(F.floor(s["digits"] / 4), F.lit(5)))]
    total = sum((F.coalesce(F.try_element_at(table, n), F.lit(0.0)) for n in names), F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each text: ``key`` and ``spans``, one row per input row.

    Spans have a kind, a start and an end (exclusive) in code points, ordered
    by start, then by ``KINDS``, and ``score``, the classifier's probability.
    Spans of the ``BASE`` kinds are all returned; others if the classifier
    accepts them and no base span touches them. Null and empty texts have none,
    and an empty table gives an empty result. Other columns are ignored.

    Only counts by kind, votes and digits reach the driver: a table whose size
    the labelers bound, whatever the input.
    """
    found = staged(candidates(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))), "candidates")
    digits = F.least(F.col("s.digits"), F.lit(20)).alias("digits")
    table = found.select(F.explode("found").alias("s")).groupBy("s.kind", *[f"s.{v}" for v in VOTES], digits).count().collect()
    counts = {tuple(r)[:-1]: r["count"] for r in table}
    votes: dict[tuple, int] = defaultdict(int)
    for k, n in counts.items():
        votes[k[:-1]] += n
    weights = train_classifier(counts, reliabilities(votes))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))

    def chosen(sure: Column) -> Column:
        free = F.filter("found", lambda s: ~s["kind"].isin(*BASE) & (_score(s, weights) >= 0.5)
                        & ~F.exists(sure, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        order = F.array(*map(F.lit, KINDS))
        ranked = F.transform(F.concat(sure, free), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"),
                                                                      s["end"].alias("end"), s["kind"].alias("kind"), _score(s, weights).alias("score")))
        return F.transform(F.sort_array(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))

    return found.select(F.col("key").alias(key), bind(base, chosen).alias("spans"))
