"""Secrets in texts: one automaton pass finds the texts, exact spans follow."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.automaton import Automaton

SPAN = "array<struct<kind:string,start:int,end:int>>"


class Rule(NamedTuple):
    """``evidence`` is what the automaton looks for: every span that counts has
    it inside, and it stays short, which keeps the automaton small. ``span``
    gives the exact borders; group ``part`` of a match, or all of it for 0,
    needs ``least`` characters."""
    kind: str
    evidence: str
    span: str
    part: int = 0
    least: int = 1


_NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_GAP = r"""(?:\\[nr]|[\s"'>#*|,+])"""  # between key lines, also where they are quoted or stand in source code
_KEY_END = r"-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
#: What follows a private key's first line: all up to its last line or, where
#: that is missing, all key lines, of which only the last may be short.
_KEY_BODY = (rf"""(?:(?:[A-Za-z0-9+/=:,\s"'>#*|\\]|-(?!----))*+{_KEY_END}"""
             rf"""|(?:{_GAP}*+(?:Proc-Type|DEK-Info):\x20?[\w,-]++)*+(?:{_GAP}++[A-Za-z0-9+/]{{16,}}+={{0,2}})++"""
             rf"""(?:(?:\\r)?(?:\\n|\r?\n){_GAP}*+[A-Za-z0-9+/]++={{0,2}}(?=\x20*(?:[\r\n\\"']|\Z)))?)?""")
#: General shapes first; then formats that issuers publish for their keys.
RULES = (
    Rule("assign", _NAMED + "[A-Za-z0-9+/_.=-]", _NAMED + "([A-Za-z0-9+/_.=-]+)", 1, 6),
    Rule("access", "AKIA", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{16}", "[0-9a-f]+", 0, 24),
    Rule("github", "gh[opsu]_", "gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("slack", "xox[abprs]-", "xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza", "AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", "-----BEGIN ", "-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE = ("assign", "access", "hex")


def spans_of(text: str, rule: Rule) -> list[tuple[str, int, int]]:
    """All spans of one rule: leftmost matches that don't overlap, short ones dropped."""
    return [(rule.kind, *m.span()) for m in re.finditer(rule.span, text, re.A) if len(m[rule.part]) >= rule.least]


def _finder(rules: tuple[Rule, ...]):
    """A function from texts to their spans, by start, then by the order of ``rules``."""
    automaton = Automaton([r.evidence for r in rules])

    def find(texts: list[str]) -> list[list[tuple[str, int, int]]]:
        masks = automaton.scan([x.encode() for x in texts]).tolist() if texts else []
        return [sorted((s for k, r in enumerate(rules) if mask >> k & 1 for s in spans_of(x, r)), key=lambda s: s[1]) if mask else []
                for x, mask in zip(texts, masks)]
    return find


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with an array column ``name`` of the secrets in each text.

    Spans have a kind, a start and an end (exclusive) in code points, ordered
    by start, then by the order of ``rules``. Null and empty texts have none.
    All columns, the text included, are kept; only a column already called
    ``name`` is replaced.
    """
    find = _finder(rules)
    rest = [c for c in docs.columns if c != name]
    schema = docs.select([f"`{c}`" for c in rest]).withColumn(name, F.lit(None).cast(SPAN)).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = find([x or "" for x in batch.column(rest.index(text)).to_pylist()])
            column = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*rest, name])

    return docs.select([f"`{c}`" for c in rest]).mapInArrow(run, schema)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with ``<kind>`` for each span; spans that overlap are one, under the first one's kind."""
    pieces, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            pieces += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def without_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``<kind>``; all rows and columns stay.

    Null texts stay null and empty ones empty; an empty table gives an empty result.
    """
    find, place = _finder(rules), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            clean = [x and masked(x, s) for x, s in zip(texts, find([x or "" for x in texts]))]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
