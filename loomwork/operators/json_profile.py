"""What JSON texts really contain, without knowing their keys."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "path string, type string, texts bigint, occurrences bigint, max_length bigint"
#: Distinct paths that a task counts before it hands them on.
HELD_PATHS = 100_000


class _Pairs(list):
    """An object's keys and values as written, repeated keys included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_Pairs, parse_constant=_no_constant, parse_int=float, parse_float=float)


def values_of(text: str) -> Iterator[tuple[str, str, int | None]]:
    """Path, type and, for strings, length of every value in a JSON text."""
    try:
        todo = [("", _DECODER.decode(text))]
    except (ValueError, RecursionError):  # the latter: nested beyond any real document
        yield "", "invalid", None
        return
    while todo:
        path, value = todo.pop()
        match value:
            case _Pairs():
                yield path, "object", None
                todo += [(f"{path}.{key}" if path else key, x) for key, x in value]
            case list():
                yield path, "array", None
                todo += [(f"{path}[]", x) for x in value]
            case str():
                yield path, "string", len(value)
            case bool():
                yield path, "boolean", None
            case None:
                yield path, "null", None
            case _:
                yield path, "number", None


def json_profile(texts: DataFrame, column: str) -> DataFrame:
    """Every key path of the JSON texts with the types of its values.

    Paths are object keys joined by dots, with ``[]`` after each array. Returns
    ``path``, ``type``, ``texts`` (rows that have such a value), ``occurrences``
    and ``max_length`` (of strings, in characters). A text that isn't exactly
    one JSON value counts as type ``invalid`` of the empty path; null texts and
    white space count for nothing.

    Keys can't be known beforehand and may lie at any depth, so each task walks
    its texts once and hands on one row per path and type, not one per value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total, longest = Counter(), Counter(), {}

        def rows() -> pa.RecordBatch:
            columns = zip(*[(*k, n, total[k], longest.get(k)) for k, n in seen.items()]) if seen else [[]] * 5
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["path", "type", "texts", "occurrences", "max_length"])

        for batch in batches:
            for text in batch.column(0):
                own = Counter()
                for path, kind, length in values_of(text.as_py()):
                    own[path, kind] += 1
                    if length is not None:
                        longest[path, kind] = max(length, longest.get((path, kind), 0))
                seen.update(own.keys())
                total.update(own)
            if len(seen) > HELD_PATHS:
                yield rows()
                seen.clear(), total.clear(), longest.clear()
        yield rows()

    kept = texts.select(column).where(F.col(column).rlike(r"[^ \t\n\x0B\f\r]"))
    return kept.mapInArrow(run, SCHEMA).groupBy("path", "type").agg(*[f(c).alias(c) for c, f in (("texts", F.sum), ("occurrences", F.sum), ("max_length", F.max))])
