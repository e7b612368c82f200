"""Packing documents into full training windows with lexical neighbours.

Documents are dealt into shards of bounded size by their most telling subwords,
so likely neighbours meet however large the corpus is. Each shard is indexed by
BM25; a seed document asks the index for unused neighbours, which fill the
rest of its window. What doesn't fit opens the next window, so windows are
full and texts that share words are learnt together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.common import staged
from loomwork.llm.subwords import encoder

#: Bytes of ids in a shard, on average.
SHARD_BYTES = 12 << 20
#: BM25's constants, and the share of a shard's documents above which a subword's weights are kept for all of them.
K1, B, COMMON = 1.2, 0.75, 1 / 8


def _postings(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, the documents that hold them and how often, by term and document."""
    # Sorting (term, document) pairs puts a term's postings side by side.
    pairs = np.concatenate(docs).astype(np.uint64) << 32 | np.repeat(np.arange(len(docs), dtype=np.uint64), [len(d) for d in docs])
    pairs.sort()
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    return (pairs[first] >> 32).astype(np.int64), (pairs[first] & 0xFFFFFFFF).astype(np.int64), np.diff(np.append(first, len(pairs)))


def rarity_of(having: np.ndarray, docs: int) -> np.ndarray:
    """BM25's weight of terms that so many of the documents have."""
    return np.log1p((docs - having + 0.5) / (having + 0.5))


class TermCounter:
    """The distinct terms of single documents, found without sorting."""

    def __init__(self, vocabulary: int) -> None:
        self.place = np.zeros(vocabulary, np.int64)

    def terms(self, ids: np.ndarray) -> np.ndarray:
        """Each term once, by its last place."""
        places = np.arange(len(ids))
        self.place[ids] = places
        return ids[self.place[ids] == places]

    def telling(self, ids: np.ndarray, rarity: np.ndarray) -> tuple[int, int]:
        """The document's most telling term and the next one, or the same if it has no other."""
        terms = self.terms(ids)
        self.place[terms] = np.arange(len(terms))
        often = np.bincount(self.place[ids])
        weight = rarity[terms] * often / (often + K1)
        first = weight.argmax()
        weight[first] = -1
        return int(terms[first]), int(terms[weight.argmax()])


class ShardIndex:
    """BM25 postings over the subword ids of a shard's documents.

    ``rarity`` has each term's weight in the whole corpus; without it, the
    shard is the corpus.
    """

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray | None = None) -> None:
        self.docs = docs
        lengths = np.array([len(d) for d in docs])
        terms, self.holders, often = _postings(docs)
        self.bounds = np.searchsorted(terms, np.arange(terms[-1] + 2))
        self.having = np.diff(self.bounds)
        rarity = rarity_of(self.having, len(docs)) if rarity is None else rarity
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = rarity[terms] * often * (K1 + 1) / (often + norm[self.holders])
        # Common terms are in most queries: a row of weights each, which adds up faster than a list.
        common = self.having > max(COMMON * len(docs), 1)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(docs)), np.float32)
        held = common[terms]
        self.rows[self.row[terms[held]], self.holders[held]] = self.weights[held]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all terms of the seed."""
        terms = np.unique(self.docs[seed])
        row = self.row[terms]
        listed = terms[row < 0]
        sizes = self.having[listed]
        places = np.repeat(self.bounds[listed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.rows[row[row >= 0]].sum(axis=0) + np.bincount(self.holders[places], self.weights[places], len(self.docs))

    def neighbours(self, seed: int, free: np.ndarray, most: int) -> list[int]:
        """Free documents by falling score; those that share no term are left out."""
        scores = self.scores(seed)
        scores[~free] = 0
        best = np.argpartition(-scores, most)[:most] if most < len(scores) else np.arange(len(scores))
        return [int(d) for d in best[np.argsort(-scores[best], kind="stable")] if scores[d] > 0]


def pack(docs: list[np.ndarray], window: int, rarity: np.ndarray | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of a shard as (document, start, length, sequence, offset).

    All sequences are full but what is left at the end, which is cut into
    sequences whose lengths are powers of two and need no padding either.
    """
    index, free = ShardIndex(docs, rarity), np.ones(len(docs), bool)
    left = int(sum(map(len, docs)))
    sequence, offset, room = 0, 0, min(window, 1 << left.bit_length() - 1) if left < window else window
    queue: list[int] = []
    for first in range(len(docs)):
        if not free[first]:
            continue
        free[first] = False
        queue, seed = [first], first
        while queue:
            doc = queue.pop(0)
            at = 0
            while at < len(docs[doc]):
                size = min(room - offset, len(docs[doc]) - at)
                seed = seed if offset else doc  # the document that opens a window asks for its neighbours
                yield doc, at, size, sequence, offset
                at, offset, left = at + size, offset + size, left - size
                if offset == room:
                    sequence, offset, room = sequence + 1, 0, window if left >= window else 1 << max(left.bit_length() - 1, 0)
            if not queue and offset:  # the window is still open
                near = index.neighbours(seed, free, 16)
                need = room - offset
                for d in near:
                    if need <= 0:
                        break
                    queue.append(d)
                    free[d] = False
                    need -= len(docs[d])


def _shards(coded: DataFrame, vocabulary: int) -> tuple[DataFrame, np.ndarray]:
    """``coded`` with a ``shard`` for each document, and the rarity of each id.

    Documents with the same most telling term lie together. Terms with more
    than a shard are divided by the next term, and what is still too large at
    random. The driver gets a number for each id and for each such division.
    """
    most = SHARD_BYTES

    def sums(rows: DataFrame, places, size: int) -> np.ndarray:
        """Totals for each of ``size`` places; ``places`` gives a batch's places and weights."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += np.bincount(*places(batch), minlength=size)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], names=["place", "n"])

        result = np.zeros(size)
        for place, n in rows.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
            result[place] = n
        return result

    def distinct_terms(batch: pa.RecordBatch) -> tuple[np.ndarray]:
        counter = TermCounter(vocabulary)
        return (np.concatenate([counter.terms(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(0)]),)

    having = sums(coded.select("ids"), distinct_terms, vocabulary)
    rarity = rarity_of(having, coded.count())
    telling = np.where(having > 1, rarity, 0)  # a term of one document brings none together

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(vocabulary)
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(0)]
            first, following = zip(*[counter.telling(x, telling) for x in ids])
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(following, pa.int64()), pa.array([4 * len(x) for x in ids], pa.int64())],
                                             names=["first", "next", "size"])

    told = staged(coded.select("ids").mapInArrow(tell, "first bigint, next bigint, size bigint"), "telling_terms")
    weight = sums(told, lambda b: (b.column(0).to_numpy(), b.column(2).to_numpy()), vocabulary)
    parts = np.where(weight > most, 16 * np.ceil(weight / most), 1).astype(np.int64)
    base = np.cumsum(parts) - parts

    def place_of(first: np.ndarray, following: np.ndarray) -> np.ndarray:
        return base[first] + following * 2654435761 % 2 ** 32 % parts[first]

    weight = sums(told, lambda b: (place_of(b.column(0).to_numpy(), b.column(1).to_numpy()), b.column(2).to_numpy()), int(parts.sum()))
    before = np.cumsum(weight) - weight

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, counter = np.random.default_rng(TaskContext.get().partitionId()), TermCounter(vocabulary)
        for batch in batches:
            terms = [counter.telling(np.frombuffer(x.as_buffer(), "<u4"), telling) for x in batch.column(1)]
            place = place_of(*np.array(terms, np.int64).T)
            spread = np.where(weight[place] > most, rng.random(len(place)) * weight[place], 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(((before[place] + spread) // most).astype(np.int64))], names=["key", "ids", "shard"])

    kind = coded.schema["key"].dataType.simpleString()
    return coded.mapInArrow(deal, f"key {kind}, ids binary, shard bigint"), rarity


def packed_sequences(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 2, window: int = 4096) -> DataFrame:
    """Pack every document, whole, into sequences of at most ``window`` ids.

    ``tokenizer`` is a tokenizer file that executors can read; ``end`` follows
    each document. Returns a row per piece: ``key``, ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Null and
    empty texts are one end id; an empty table gives an empty result. Other
    columns are ignored.
    """
    plain = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last = encoder(tokenizer), np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [x + last for x in coder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["key", "ids"])

    coded = staged(plain.mapInArrow(encode, f"key {kind}, ids binary"), "coded")
    dealt, rarity = _shards(coded, max(encoder(tokenizer).tokenizer.get_vocab_size(), end + 1))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("ids", "ascending")])
        shard = table["shard"][0].as_py()
        ids = [np.frombuffer(x, "<u4") for x in table["ids"].to_pylist()]
        doc, start, length, sequence, offset = map(list, zip(*pack(ids, window, rarity)))
        pieces = [ids[d][a:a + n].tobytes() for d, a, n in zip(doc, start, length)]
        return pa.table({
            "key": table["key"].take(pa.array(doc)), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
            "ids": pa.array(pieces, pa.binary()), "doc_tokens": pa.array([len(ids[d]) for d in doc], pa.int64()),
            "sequence_id": pa.array([shard << 32 | s for s in sequence], pa.int64()), "offset": pa.array(offset, pa.int64())})

    return (dealt.groupBy("shard").applyInArrow(run, f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
            .withColumnRenamed("key", key))
