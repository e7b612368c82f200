"""Benchmark passages in documents, found by winnowing.

Of every window of ten words, the smallest hash of its five-word grams is its
fingerprint, so texts that share ten words in a row share a fingerprint,
wherever the passage stands. The benchmark's fingerprints go into a filter of
bounded size. A document's fingerprints that pass it are extended to the
windows around them, and these are joined with the benchmark's windows by a
digest of their words, which settles what is really shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.common import staged
from loomwork.llm.license_scan import words_of

#: Words of a window and of the grams whose smallest hash is its fingerprint.
SPAN, GRAM = 10, 5
#: Most bits of the filter (8 MB), however large the benchmark is.
FILTER_BITS = 1 << 26
#: Words whose hashes a task remembers.
CACHED_WORDS = 1 << 20
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


class _WordHashes(dict):
    """The hash of each word, computed when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each window of ``size`` words, by the window's first word.

    A window shorter than ``SPAN`` is a gram of its own.
    """
    gram = GRAM if size == SPAN else size
    if len(hashes) < size:
        return np.empty(0, np.int64)
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * _STEP + hashes[i:i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * _MIX
    least = grams[:len(hashes) - size + 1].copy()
    for i in range(1, size - gram + 1):
        np.minimum(least, grams[i:i + len(least)], out=least)
    return least.view(np.int64)


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of the benchmark: ``item``, ``size``, ``mark`` (its fingerprint) and ``window`` (a digest of its words).

    An item of fewer than ten words is one window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                if size := min(SPAN, len(words)):
                    marks = fingerprints(hashes.of(words), size).tolist()
                    rows += [(item, size, mark, _digest(words[i:i + size])) for i, mark in enumerate(marks)]
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                             names=["item", "size", "mark", "window"])

    return items.select(F.col(key).cast("string"), text).mapInArrow(run, "item string, size int, mark bigint, window binary").distinct()


def fingerprint_filter(windows: DataFrame) -> np.ndarray:
    """Which fingerprints the benchmark has, as a bit for each of their lowest digits.

    There are 32 bits for each window, up to ``FILTER_BITS``. A filter that is
    too full lets more through; the join with the windows sorts that out.
    """
    bits = min(FILTER_BITS, 1 << (32 * windows.count() + 64).bit_length())
    slot = F.col("mark").bitwiseAND(F.lit(bits - 1))
    cells = (windows.select(F.shiftright(slot, 6).alias("cell"), F.expr("shiftleft(1L, cast(mark & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    found = np.zeros(bits // 64, np.int64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return found


def _passing(marks: np.ndarray, held: np.ndarray) -> np.ndarray:
    """First words of the windows whose fingerprint passes the filter."""
    kept = np.flatnonzero(np.diff(marks, prepend=~marks[:1]))  # neighbours mostly share theirs
    low = marks[kept] & (len(held) * 64 - 1)
    passes = (held[low >> 6] >> (low & 63)) & 1 == 1
    if not passes.any():
        return kept[:0]
    return np.flatnonzero(np.repeat(passes, np.diff(kept, append=len(marks))))


def shared_windows(docs: DataFrame, held: np.ndarray, sizes: list[int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``spans`` of each document: windows that may be the benchmark's."""
    schema = docs.select(key, F.lit(0).cast("bigint").alias("n_words"),
                         F.lit(None).cast("array<struct<start:int,size:int,window:binary>>").alias("spans")).schema
    span = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("window", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            counts, spans = [], []
            for x in batch.column(1):
                words = words_of(x.as_py())
                known = hashes.of(words)
                counts.append(len(words))
                spans.append([(i, size, _digest(words[i:i + size])) for size in sizes if size <= len(words)
                              for i in _passing(fingerprints(known, size), held).tolist()])
            spans = [[dict(zip(("start", "size", "window"), s)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, span)], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def find_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                        item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of the benchmark, one row per document.

    A passage is ten words of an item in a row, or a whole shorter item. Words
    are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    Returns ``key``, ``n_words``, ``n_hit`` (words in any passage) and
    ``items``, the ids of the items concerned as sorted strings. Null and empty
    texts have no words. Items without an id count for ``n_hit`` only, and
    items that repeat an id are one. Either table may be empty, and other
    columns are ignored.
    """
    windows = staged(item_windows(items, item_key, item_text), "benchmark_windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # ten at most
    found = shared_windows(docs, fingerprint_filter(windows), sizes, key, text)
    found = staged(found.select(F.col(key).alias("key"), "n_words", "spans", F.monotonically_increasing_id().alias("row")), "shared_windows")
    spans = (found.where(F.size("spans") > 0).select("row", F.explode("spans").alias("s"))
             .select("row", "s.window", "s.start", (F.col("s.start") + F.col("s.size")).alias("end")))
    real = spans.join(windows.select("window").distinct(), "window", "left_semi")
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    hit = (real.select("row", F.greatest(F.lit(0), F.col("end") - F.greatest("start", before)).alias("fresh"))
           .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    named = (spans.select("row", "window").distinct().join(windows.where("item is not null").select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (found.drop("spans").join(hit, "row", "left").join(named, "row", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
