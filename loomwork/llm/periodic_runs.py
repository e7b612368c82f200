"""Periodic runs of words, found with a grammar made by recompression.

A run of period q and four periods or more holds the same word at four places
q apart, on a grid whose step is q. Such places are the candidates; over all
periods there are n log n grid places, not n squared. A candidate is then
extended in both directions as far as its words keep repeating. How far two
places agree is read from a grammar that shortens the words by turns: equal
neighbours become one symbol with a count, then pairs of different neighbours
become one symbol. Equal passages get equal symbols but for their borders, so
one comparison on each level is enough.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least words of a run, and least times that its period fits in.
LEAST_LENGTH, LEAST_PERIODS = 6, 4
#: Words whose runs are searched together, and candidates extended together.
BATCH_WORDS, BATCH_CANDIDATES = 1 << 20, 1 << 18


def _named(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, equal pairs alike."""
    return np.unique(high * (int(low.max()) + 1) + low, return_inverse=True)[1]


class Grammar:
    """``symbols``, shortened level by level until no symbol occurs twice.

    The last symbol must occur once only, so that no comparison runs past it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        #: Of each level: its symbols, the first child of each symbol above it, and each symbol's parent.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        chance, symbols = np.random.default_rng(0), symbols.astype(np.int64)
        while len(np.unique(symbols)) < len(symbols):
            begins = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            if not begins.all():
                symbols = self._add(symbols, begins)
            side = chance.random(int(symbols.max()) + 1) < 0.5
            ahead, behind = side[symbols[:-1]], side[symbols[1:]]
            joins = max(ahead & ~behind, behind & ~ahead, key=np.count_nonzero)
            if joins.any():
                symbols = self._add(symbols, np.concatenate([[True], ~joins]))

    def _add(self, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Join each symbol with the following ones that don't begin a new one."""
        first = np.flatnonzero(begins)
        ends = np.append(first, len(symbols))
        self.levels.append((symbols, ends, np.cumsum(begins) - 1))
        size = np.diff(ends)
        # The last child and the count tell blocks apart, and pairs too.
        return _named(_named(symbols[first], symbols[ends[1:] - 1]), size)

    def agreement(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from ``i`` on equal those from ``j`` on, for different places."""
        a, b, live, halted = i.copy(), j.copy(), np.arange(len(i)), []
        for symbols, first, parent in self.levels:  # up, while whole symbols agree
            x, y = a[live], b[live]
            up_x, up_y = parent[x], parent[y]
            begin = (first[up_x] == x) & (first[up_y] == y)
            left_x, left_y = first[up_x + 1] - x, first[up_y + 1] - y
            same = symbols[x] == symbols[y]
            on = begin | (same & (left_x == left_y))
            step = np.where(same, np.minimum(left_x, left_y), 0)
            a[live] = np.where(on, up_x + ~begin, x + step)
            b[live] = np.where(on, up_y + ~begin, y + step)
            halted.append(live[~on])
            live = live[on]
        for (symbols, first, _), more in zip(reversed(self.levels), reversed(halted)):  # down, into the symbols that differ
            x, y = a[live], b[live]
            size_x, size_y = first[x + 1] - first[x], first[y + 1] - first[y]
            x, y = first[x], first[y]
            step = np.where(symbols[x] == symbols[y], np.where(size_x == size_y, 1, np.minimum(size_x, size_y)), 0)
            a[live], b[live] = x + step, y + step
            live = np.concatenate([live, more])
        return a - i


def grid_candidates(symbols: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that every run passes through.

    ``symbols`` holds texts with a symbol of its own after each, longest first;
    ``ends`` and ``sizes`` say where they end and how long they are.
    """
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for q in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        last = np.searchsorted(-sizes, -LEAST_PERIODS * q, "right") - 1
        grid = symbols[:ends[last] + 1:q]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            found = np.unique(-(-found // 3)) * 3 * q  # every third grid place is enough
            places.append(found)
            periods.append(np.full(len(found), q))
    return np.concatenate(places), np.concatenate(periods)


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and smallest period of each run, for texts given as word numbers."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= LEAST_LENGTH), key=lambda i: -len(texts[i]))
    if not order:
        return found

    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts, each between symbols that occur once, and where they start and end."""
        top = 1 + max(int(texts[i].max()) for i in chosen)
        parts = [np.array([top])]
        for n, i in enumerate(chosen, 1):
            parts += [texts[i], np.array([top + n])]
        sizes = np.array([len(texts[i]) for i in chosen])
        ends = np.cumsum(sizes + 1)
        return np.concatenate(parts), ends - sizes, ends

    symbols, starts, ends = joined(order)
    places, periods = grid_candidates(symbols, ends, ends - starts)
    text = np.searchsorted(ends, places)
    inside = places + periods < ends[text]  # others compare two texts
    places, periods, text = places[inside], periods[inside], text[inside]
    held, text_now = np.unique(text, return_inverse=True)
    if not len(held):
        return found
    symbols, new_starts, _ = joined([order[t] for t in held])
    places = places - starts[text] + new_starts[text_now]
    forward, backward = Grammar(symbols), Grammar(symbols[::-1])
    runs = []
    for at in range(0, len(places), BATCH_CANDIDATES):
        x, q, t = (v[at:at + BATCH_CANDIDATES] for v in (places, periods, text_now))
        before = backward.agreement(len(symbols) - x, len(symbols) - x - q)
        length = before + forward.agreement(x, x + q) + q
        long = length >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * q)
        runs.append(np.stack([t, x - before - new_starts[t], length, q], axis=1)[long])
    runs = np.unique(np.concatenate(runs), axis=0)
    runs = runs[np.unique(runs[:, :3], axis=0, return_index=True)[1]]  # the smallest period of each stretch
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    for t, rows in zip(held, np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(held))))):
        found[order[t]] = rows
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words but those that follow the first period of a run that holds them."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of each text, and the text without their repetitions, one row per input row.

    A run is a stretch of words that repeats every ``period`` words, at least
    four times and six words long, and that can't be made longer. Words are
    split at ASCII white space. Returns ``key``, ``runs`` (``start``,
    ``length`` and smallest ``period`` of each in words, by start, then period)
    and ``collapsed``: the words with one space between them, without those
    that lie in a run but not in its first period. Null and empty texts have no
    runs and collapse to an empty text; an empty table gives an empty result.
    Other columns are ignored.
    """
    schema = docs.select(key, F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>").alias("runs"),
                         F.lit(None).cast("string").alias("collapsed")).schema
    kind = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def solved(texts: list[bytes], numbers: list[np.ndarray]) -> tuple[list, list]:
        runs = runs_of(numbers)
        return ([[dict(zip(("start", "length", "period"), r)) for r in rows.tolist()] for rows in runs],
                [b" ".join(_without_repeats(t.split(b" "), r)) if len(r) else t for t, r in zip(texts, runs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size, texts, numbers = 0, 0, [], []
            known: dict[bytes, int] = defaultdict(count().__next__)
            for row, x in enumerate(batch.column(1), 1):
                words = (x.as_py() or "").encode().split()
                numbers.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                texts.append(b" ".join(words))
                size += len(words)
                if size >= BATCH_WORDS or row == len(batch):
                    runs, collapsed = solved(texts, numbers)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[begin:row], pa.array(runs, pa.list_(kind)), pa.array(collapsed, pa.string())],
                                                     names=schema.names)
                    begin, size, texts, numbers = row, 0, [], []
                    known.clear()

    return docs.select(key, text).mapInArrow(run, schema)
