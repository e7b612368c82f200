"""Licence notices by a positional index of rare words.

Templates are indexed by word and place. A text's rarest licence words look up
the templates that have them, and the difference of both places says where the
template would lie in the text. There both are compared word by word, in order, with a
few words more or less, and the template's key phrases must all be there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, usual wording, and the phrases without which it is another licence.
TEMPLATES = (
    ("mit", "Released under the MIT License", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction", ("free of charge", "without restriction")),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ("general public license version 3",)),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ("general public license version 2",)),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation", ("gnu general public license", "free software foundation")),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met", ("source and binary forms", "following conditions")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     ("with or without fee",)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
)
#: Rarest licence words of a text that are looked up, the share of a template's
#: words that must be there in order, and how far added or missing words may
#: shift them.
RARE_WORDS, LEAST_MATCH, SHIFT = 8, 0.8, 4

_NO_WORD = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes.maketrans(_NO_WORD, b" " * len(_NO_WORD))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().lower().translate(_TO_SPACE).split()


def _places(words: list[bytes], phrase: list[bytes], last: bytes) -> list[int]:
    """Starts of a phrase, searched by its last word, which is seldom elsewhere."""
    found, at, n = [], 0, len(phrase)
    for _ in range(words.count(last)):
        at = words.index(last, at) + 1
        if at >= n and words[at - n:at] == phrase:
            found.append(at - n)
    return found


def _in_order(own: list[bytes], text: list[bytes], start: int) -> int:
    """Most words of ``own`` that ``text`` has in order, each within ``SHIFT`` of its place after ``start``."""
    best = [0] * (len(text) + 1)  # by how much of the text is used
    for place, word in enumerate(own):
        low, high = max(start + place - SHIFT, 0), min(start + place + SHIFT + 1, len(text))
        before = best[low] if low < high else 0
        for at in range(low, high):
            here = best[at + 1]
            best[at + 1] = max(here, best[at], before + (text[at] == word))
            before = here
        if low < high:
            best[high:] = [max(best[high], x) for x in best[high:]]
    return best[-1]


class LicenceIndex:
    """Templates by word and place. ``holders`` says how many texts of the corpus have a word."""

    def __init__(self, templates, holders: dict[bytes, int], texts: int) -> None:
        self.templates = [(label, words_of(text), [words_of(k) for k in keys]) for label, text, keys in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, (_, words, _) in enumerate(self.templates):
            for place, word in enumerate(words):
                self.postings[word].append((t, place))
        self.rarity = {w: math.log((1 + texts) / (1 + holders.get(w, 0))) for w in self.postings}
        self.needed = [frozenset(w for k in keys for w in k) for _, _, keys in self.templates]

    def match(self, words: list[bytes]) -> tuple[list[str], float]:
        """Labels of the templates found, and the best share of words in place."""
        have = self.postings.keys() & set(words)
        open_ = {t for t, need in enumerate(self.needed) if need <= have}
        if not open_:  # no template has all its key phrases
            return [], 0.0
        rare = set(sorted(have, key=lambda w: (-self.rarity[w], w))[:RARE_WORDS])
        for t in open_:  # each open template is looked up by one word of its own at least
            rare.add(max(self.needed[t], key=lambda w: (self.rarity[w], w)))
        votes: Counter = Counter()
        for place, word in enumerate(words):
            if word in rare:
                votes.update((t, place - p) for t, p in self.postings[word] if t in open_)
        labels, best = set(), 0.0
        for t, start in votes:
            label, own, keys = self.templates[t]
            low = max(start - SHIFT, 0)
            text = words[low:max(start + len(own) + SHIFT, 0)]
            if len(own) - sum((Counter(own) - Counter(text)).values()) < LEAST_MATCH * len(own):
                continue  # too few of its words, in whatever order
            share = _in_order(own, text, start - low) / len(own)
            if share >= LEAST_MATCH and all(any(text[i:i + len(k)] == k for i in range(len(text))) for k in keys):
                labels.add(label)
                best = max(best, share)
        return sorted(labels), best


def word_holders(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> tuple[dict[bytes, int], int]:
    """How many texts have each word of the templates, and how many texts there are.

    The templates' vocabulary bounds what the driver gets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for x in batch.column(0).to_pylist():
                counts.update(vocabulary & set(words_of(x)))
                counts[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    rows = docs.select(text).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n")).collect()
    counts = {bytes(w): n for w, n in rows}
    return counts, counts.pop(b"", 0)


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", templates=TEMPLATES) -> DataFrame:
    """Licence phrases and notices of each text, one row per input row.

    Returns ``key``, ``n_words``, ``n_places`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``phrase_labels`` and ``labels`` (with those of notices; sorted
    arrays) and ``score``, the best match of a notice from 0 to 1. Null and
    empty texts have none; an empty table gives an empty result. Other columns
    are ignored.
    """
    vocabulary = frozenset(w for _, wording, _ in templates for w in words_of(wording))
    index = LicenceIndex(templates, *word_holders(docs, vocabulary, text))
    phrases = [(words_of(p), label) for p, label in PHRASES.items()]
    schema = docs.select(F.col(key), *[F.lit(None).cast(t).alias(n) for n, t in (
        ("n_words", "bigint"), ("n_places", "bigint"), ("first_word", "bigint"), ("last_word", "bigint"),
        ("phrase_labels", "array<string>"), ("labels", "array<string>"), ("score", "double"))]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in batch.column(1).to_pylist():
                words = words_of(x)
                places = {label: _places(words, p, p[-1]) for p, label in phrases}
                starts = [i for found in places.values() for i in found]
                plain = sorted(label for label, found in places.items() if found)
                labels, score = index.match(words)
                rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None), plain, sorted({*plain, *labels}), score))
            kinds = (*[pa.int64()] * 4, pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
