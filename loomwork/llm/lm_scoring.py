"""Scoring texts with language models learnt from the corpus.

Two scores per text: a smoothed unigram model over words, whose counts cover
all training texts, and a causal attention model over subword ids. Texts that
a checksum of their key holds out are scored, never learnt from.

Words are counted per chunk of texts. Only each chunk's distinct words are
shuffled, and every chunk gets back the corpus counts of its own words, so
neither the vocabulary nor a common word meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm import attention
from loomwork.llm.common import staged
from loomwork.llm.subwords import encoder

CHUNK_BYTES = 48 << 20
#: Times that all training texts are learnt from; models are averaged after each.
ROUNDS = 2
START = END = 2
#: Parts that model weights are averaged in.
PARTS = 32


class _Codes(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _coded(docs: DataFrame, tokenizer: str, held_out: str) -> DataFrame:
    """Texts as word codes and subword ids, and the words of each chunk.

    Rows with a ``word`` list a chunk's dictionary: its code and its count in
    training texts. The other rows are documents.
    """
    kind = docs.schema["key"].dataType.simpleString()
    schema = f"chunk string, key {kind}, held_out boolean, codes binary, ids binary, word binary, code int, n bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, size, chunk, number = encoder(tokenizer), 0, "", 0
        codes, counts = _Codes(), np.zeros(0, np.int64)

        def dictionary() -> pa.RecordBatch:
            n, none = len(codes), pa.nulls(len(codes))
            full = np.concatenate([counts, np.zeros(n - len(counts), np.int64)])
            return pa.RecordBatch.from_arrays([
                pa.array([chunk] * n, pa.string()), none.cast(key_type), none.cast(pa.bool_()), none.cast(pa.binary()), none.cast(pa.binary()),
                pa.array(codes, pa.binary()), pa.array(np.arange(n, dtype=np.int32)), pa.array(full)], names=names)

        names = ["chunk", "key", "held_out", "codes", "ids", "word", "code", "n"]
        for batch in batches:
            key_type = batch.column(0).type
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                if not codes:
                    chunk, number = f"{TaskContext.get().partitionId()}.{number}", number + 1
                held, seen, rows, ids = part.column(2).to_pylist(), [], [], []
                for text, out in zip(part.column(1).to_pylist(), held):
                    raw = text.encode()
                    words = raw.lower().split()
                    row = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                    rows.append(row.tobytes())
                    seen += [] if out else [row]
                    ids.append(np.frombuffer(coder.join(words) if b"<|" not in raw else coder.encode([text])[0], "<u4").astype("<u2").tobytes())
                    size += len(raw)
                more = np.bincount(np.concatenate(seen), minlength=len(codes)) if seen else np.zeros(len(codes), np.int64)
                more[:len(counts)] += counts
                counts, none = more.astype(np.int64), pa.nulls(len(part))
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk] * len(part), pa.string()), part.column(0), part.column(2), pa.array(rows, pa.binary()), pa.array(ids, pa.binary()),
                    none.cast(pa.binary()), none.cast(pa.int32()), none.cast(pa.int64())], names=names)
                if size >= CHUNK_BYTES:
                    yield dictionary()
                    codes, counts, size = _Codes(), np.zeros(0, np.int64), 0
        if codes:
            yield dictionary()

    return staged(docs.select("key", "text", F.expr(held_out).alias("held_out")).mapInArrow(run, schema), "coded")


def _sequence(ids: bytes) -> np.ndarray:
    return np.concatenate([[START], np.frombuffer(ids, "<u2"), [END]]).astype(np.int64)


def id_counts(texts: DataFrame, vocabulary: int) -> np.ndarray:
    """How often the training texts have each subword id; the vocabulary bounds the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2")
            counts += np.bincount(ids, minlength=vocabulary)
            counts[END] += len(batch)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["id", "n"])

    total = np.zeros(vocabulary)
    for i, n in texts.select("ids").mapInArrow(run, "id int, n bigint").groupBy("id").agg(F.sum("n")).collect():
        total[i] = n
    return total


def learn(texts: DataFrame, classes: attention.Classes) -> dict[str, np.ndarray]:
    """Fit the attention weights on every window of the training texts.

    Tasks learn side by side, each from its own part of the texts; after each
    round their models are averaged by the windows they saw, piece by piece, so
    only one model reaches the driver.
    """
    model = attention.initial(classes)
    for turn in range(ROUNDS):
        sent = texts.sparkSession.sparkContext.broadcast((model, classes))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (now, kinds), past, seen = sent.value, {}, 0
            rng = np.random.default_rng((turn, TaskContext.get().partitionId()))
            for batch in batches:
                for at in range(0, len(batch), 2000):
                    cuts = [attention.cut(_sequence(x), attention.CONTEXT) for x in batch.column(0).slice(at, 2000).to_pylist()]
                    windows, sizes = np.concatenate([w for w, _ in cuts]), np.concatenate([n for _, n in cuts])
                    order = rng.permutation(len(windows))
                    now, seen = attention.train(now, windows[order], sizes[order], kinds, past=past), seen + len(windows)
            if seen:
                flat = np.concatenate([now[k].ravel() for k in sorted(now)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(PARTS), pa.int32()), pa.array([seen] * PARTS, pa.int64()),
                    pa.array([x.tobytes() for x in np.array_split(flat, PARTS)], pa.binary())], names=["part", "seen", "weights"])

        def average(table: pa.Table) -> pa.Table:
            seen = table["seen"].to_pylist()
            total = sum(n * np.frombuffer(x.as_py(), np.float32).astype(float) for n, x in zip(seen, table["weights"]))
            return pa.table({"part": table["part"][:1], "weights": pa.array([(total / sum(seen)).astype(np.float32).tobytes()], pa.binary())})

        fitted = texts.select("ids").mapInArrow(fit, "part int, seen bigint, weights binary")
        parts = fitted.groupBy("part").applyInArrow(average, "part int, weights binary").collect()
        if not parts:
            break  # no training texts
        flat, at = np.concatenate([np.frombuffer(bytes(r.weights), np.float32) for r in sorted(parts)]), 0
        for k in sorted(model):
            model[k] = flat[at:at + model[k].size].reshape(model[k].shape)
            at += model[k].size
    return model


def score_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                held_out: str = "crc32(coalesce(cast(key as string), '')) % 7 = 2") -> DataFrame:
    """Both models' log10 probabilities of every text.

    ``tokenizer`` is a tokenizer file with fewer than 65,536 ids; ``held_out``
    is an SQL condition on ``key``. Returns ``key``, ``held_out``,
    ``n_tokens`` (words, A-Z in lower case, and one end), ``n_known`` (those
    in training texts), ``train_tokens``, ``unigram_score`` and ``score``, one
    row per input row. Null texts are empty ones: just the end. Without any
    training text all counts are zero. An empty table gives an empty result;
    other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = _coded(docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")), tokenizer, held_out)
    texts, words = rows.where("codes is not null"), rows.where("word is not null").select("chunk", "word", "code", "n")
    known = staged(words.withColumn("count", F.sum("n").over(Window.partitionBy("word"))).select(
        "chunk", "code", "count", (F.row_number().over(Window.partitionBy("word").orderBy("chunk")) == 1).alias("first")), "word_counts")
    ends = texts.where("not held_out").count()
    seen = known.where("first and count > 0").agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    distinct, total = seen[0] + (ends > 0), seen[1] + ends

    vocabulary = encoder(tokenizer).tokenizer.get_vocab_size()
    training = texts.where("not held_out")
    classes = attention.frequency_classes(id_counts(training, vocabulary))
    sent = docs.sparkSession.sparkContext.broadcast((learn(training, classes), classes))

    def model_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = attention.log_probabilities(sent.value[0], [_sequence(x) for x in part.column(4).to_pylist()], sent.value[1])
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(found)], names=["chunk", "key", "held_out", "codes", "score"])

    def word_scores(left: pa.Table, right: pa.Table) -> pa.Table:
        counts = np.zeros(len(right), np.int64)
        counts[right["code"].to_numpy()] = right["count"].to_numpy()
        base = np.log10(total + distinct + 1)
        logs, end = np.log10(counts + 1) - base, np.log10(ends + 1) - base
        codes = [np.frombuffer(x, np.int32) for x in left["codes"].to_pylist()]
        return pa.table({
            "key": left["key"], "held_out": left["held_out"], "n_tokens": pa.array([len(c) + 1 for c in codes], pa.int64()),
            "n_known": pa.array([int((counts[c] > 0).sum()) + (ends > 0) for c in codes], pa.int64()),
            "train_tokens": pa.array([total] * len(codes), pa.int64()),
            "unigram_score": pa.array([float(logs[c].sum() + end) for c in codes], pa.float64()), "score": left["score"]})

    scored = texts.select("chunk", "key", "held_out", "codes", "ids").mapInArrow(
        model_scores, f"chunk string, key {kind}, held_out boolean, codes binary, score double")
    return scored.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        word_scores, f"key {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, unigram_score double, score double"
    ).withColumnRenamed("key", key)
