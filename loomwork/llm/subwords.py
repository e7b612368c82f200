"""Subword ids of whole texts, with a cache of words.

White space separates words for the tokenizers used here, so a text's ids are
those of its words in order. Most words of a corpus were seen before; only new
ones are encoded.
"""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept by a process, some 200 bytes each; beyond it, the cache starts anew.
MOST_WORDS = 600_000
_MARKS = string.punctuation.encode()
# Byte-level vocabularies write each byte as a printable character: itself, or
# for the 68 that are not printable, the characters from 256 on, in order.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - _PRINTED))}


class WordEncoder(dict):
    """Words in UTF-8 with their ids as little-endian unsigned 32-bit numbers.

    For tokenizers that lower-case, drop white space and part letters from
    other characters. A word that is missing is encoded when it is asked for.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one process per core
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS)
        letters = core.decode().lower()
        plain = letters.isascii()
        if letters.isalpha() and (plain or max(letters) < "\u0300"):  # Latin letters, which need no normalising
            if core != word:
                ids = self[core] + self[word[len(core):]]
            else:
                printed = letters if plain else letters.encode().decode("latin-1").translate(_BYTE_CHARS)
                found = [t.id for t in self.merge(printed)]
                ids = struct.pack(f"<{len(found)}I", *found)
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def join(self, words: list[bytes]) -> bytes:
        """The ids of words in order."""
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        raw = [t.encode() for t in texts]
        # Names of special tokens are matched before lower-casing.
        return [self.join((t if b"<|" in t else t.lower()).split()) for t in raw]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)
