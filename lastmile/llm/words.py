"""Words of texts and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

KNOWN_WORDS = 200_000


def each(column: pa.Array, at_once: int = 256) -> Iterator:
    """The values of a column, a few at a time turned into Python objects: a batch of texts can be large."""
    for at in range(0, len(column), at_once):
        yield from column.slice(at, at_once).to_pylist()


def ascii_words(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, A-Z in lower case, as UTF-8."""
    return (text or "").encode().lower().split()


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to KNOWN_WORDS words."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
