"""Tokenizer ids and lengths of whole texts, encoded unit by unit.

A text is cut where the tokenizers' own split rules never join it: before a run of white space that
starts with a space or a line break and follows a visible character, and between a word and the
punctuation after it. The ids of the units, put together, are the ids of the text. Each worker
remembers the units it has met, so a word that returns is not encoded again.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

#: A Latin word, or else all visible text up to the next white space; with the white space before it.
#: U+0130 is no such letter: in lower case it ends in a separate dot, which joins the punctuation after it.
#: Rarer white space (tabs, no-break spaces) does not end a unit, because a split rule may look across it.
UNIT = re.compile(
    r"""\s*+[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]++(?=[ \n!-/:-@\[-`{-~]|\Z)"""
    r"""|\s*\S+(?:[^\S \n]\s*\S*)*|\s+""")

#: Characters whose Unicode normal form may differ after a change to lower case.
CASE_MATTERS = re.compile(r"[^\x00-\u02FF\u2002-\u20CF]")

BATCH_BYTES = 1 << 20
"""Characters of text encoded together: batches follow the amount of text, not the row count."""

KNOWN_UNITS = 250_000
"""Units after which a worker starts a new store. It keeps the one before as well, so frequent units
stay known while memory is bounded."""

LONGEST_KNOWN = 64
"""Characters of a unit worth remembering. Longer ones, such as sentences without spaces, hardly return."""

WORD = re.compile(r"\n? ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+")
"""A unit that split rules leave whole, so that the merge rules alone decide on its ids."""


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible ones as they are, the others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def by_size(texts: Iterable[str | None], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Cut a run of texts into lists of about ``most`` characters; null counts as empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


ENCODED_TOGETHER = 4096
"""Units per call of the tokenizer, whose results are far larger than the ids kept of them."""


class UnitEncoder:
    """Encodes texts with one tokenizer and keeps ``value`` of each distinct unit."""

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.drops_spaces = self.library_ids([" a"]) == self.library_ids(["a"])
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.line_break = self.library_ids(["\n"])[0]
        samples = [" the", "\nThe", "Stra\u00dfe", " \u00c9t\u00e9", "a"]
        self.splits_words_alike = [self.word_ids(w) for w in samples] == self.library_ids(samples)
        self.value = value
        self.known: dict[str, object] = {}
        self.known_before: dict[str, object] = {}

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(self, word: str) -> list[int]:
        """Ids of a WORD by the merge rules, which takes half the time of the whole way."""
        if word[0] == "\n":
            return self.line_break + self.word_ids(word[1:])
        if self.ignores_case:
            word = word.lower()
        if self.drops_spaces:
            word = word.lstrip()
        if word.isascii():
            word = word.replace(" ", BYTE_LETTERS[32])
        else:
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self.merges.tokenize(word)]

    def cut(self, text: str) -> list[str]:
        """Units of a text, in lower case if that is all the same to the tokenizer."""
        if self.ignores_case and not CASE_MATTERS.search(text):
            lower = text.lower()
            # A special string counts only as it is written: in capitals it is ordinary text.
            if not any(s in lower for s in self.special):
                text = lower
        return UNIT.findall(text)

    def learn(self, units: Iterable[str]) -> None:
        """Encode new units and remember their values."""
        others = []
        for unit in units:
            if self.splits_words_alike and WORD.fullmatch(unit):
                self.known[unit] = self.value(self.word_ids(unit))
            else:
                others.append(unit)
        for at in range(0, len(others), ENCODED_TOGETHER):
            part = others[at : at + ENCODED_TOGETHER]
            self.known.update(zip(part, map(self.value, self.library_ids(part))))

    def units(self, texts: Iterable[str | None]) -> Iterator[list[object]]:
        """For each text, the values of its units in order."""
        for batch in by_size(texts):
            if len(self.known) > KNOWN_UNITS:
                self.known, self.known_before = {}, self.known
            cut = [self.cut(text) for text in batch]
            new = set().union(*cut).difference(self.known)
            again = new & self.known_before.keys()
            self.known.update((unit, self.known_before[unit]) for unit in again)
            self.learn(new - again)
            found = [[self.known[u] for u in units] for units in cut]
            for unit in new:
                if len(unit) > LONGEST_KNOWN:
                    del self.known[unit]
            yield from found


def lengths(path: str, texts: Iterable[str | None]) -> Iterator[int]:
    """Number of tokens of each text."""
    for values in length_encoder(path).units(texts):
        yield sum(values)


def id_bytes(encoder: UnitEncoder, texts: Iterable[str | None]) -> Iterator[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    for values in encoder.units(texts):
        yield b"".join(values)


@lru_cache(maxsize=1)
def id_encoder(path: str) -> UnitEncoder:
    """The encoder of ids as bytes. One stays in memory, so a worker's next task knows the units of the last."""
    return UnitEncoder(path, lambda ids: struct.pack(f"<{len(ids)}I", *ids))


@lru_cache(maxsize=1)
def length_encoder(path: str) -> UnitEncoder:
    """The encoder of lengths; kept like :func:`id_encoder`."""
    return UnitEncoder(path, len)
