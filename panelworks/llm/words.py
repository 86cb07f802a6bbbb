"""Words of many texts at once: numpy over the UTF-8 bytes of Arrow columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
words are found and hashed on the raw bytes without making Python strings.
Texts are handled in slices of a few megabytes, which bounds the memory of a
task whatever the size of its batches; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"


class Texts(NamedTuple):
    """Consecutive texts: rows ``first`` to ``last`` of their batch, as bytes and offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte range, index of the text, and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def bounds(self, texts: int) -> np.ndarray:
        """Positions at which the words of each text begin, and the end of the last."""
        return np.searchsorted(self.text, np.arange(texts + 1))


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1_000_000) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``most_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + most_bytes, "right")) - 1)
        yield Texts(lo, hi, raw[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordReader:
    """Finds and hashes words.  ``lower``: hash A-Z as a-z, leaving other letters alone."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, lower: bool = False):
        code = np.arange(256, dtype=np.uint64)
        if lower:
            code[65:91] += np.uint64(32)
        self.value = mix(code + np.uint64(0x1234567))
        self.space = np.isin(np.arange(256), list(SPACES))
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            ratio = np.full(n, self.BASE, np.uint64)
            back = np.full(n, pow(self.BASE, -1, 2**64), np.uint64)
            ratio[0] = back[0] = 1
            self.up, self.down = np.cumprod(ratio), np.cumprod(back)

    def read(self, texts: Texts) -> Words:
        data, offsets = texts.data, texts.offsets
        n = len(data)
        self._powers(n + 1)
        solid = np.zeros(n + 2, bool)
        np.logical_not(self.space[data], out=solid[1:-1])
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        start = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
        end = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
        # The sum of byte value x base^position over a word, divided by base^start.
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[:n], out=total[1:])
        code = (total[end] - total[start]) * self.down[start]
        text = np.searchsorted(offsets, start, "right") - 1
        return Words(start, end, text, mix(code + (end - start).astype(np.uint64)))


def runs_of_words(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``k`` words from each position, and whether they lie in one text.

    Both arrays have one entry per word; entries near a text's end are marked false.
    """
    n = len(words.hash)
    code = np.zeros(n, np.uint64)
    whole = np.zeros(n, bool)
    if n >= k:
        m = n - k + 1
        part = np.zeros(m, np.uint64)
        for j in range(k):
            part = part * np.uint64(WordReader.BASE) + words.hash[j : j + m]
        code[:m] = mix(part)
        whole[:m] = words.text[:m] == words.text[k - 1 :]
    return code, whole


def shingle_sets(words: Words, texts: int, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``k``-word shingles.

    A text of fewer than ``k`` words has its whole word sequence as the only
    shingle; a text without words has an empty set.
    """
    code, whole = runs_of_words(words, k)
    at = words.bounds(texts)
    found = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= k:
            found.append(np.unique(code[a : b - k + 1]))
        elif b > a:
            one = np.uint64(b - a)
            for h in words.hash[a:b]:
                one = mix(np.array([one + h]))[0]
            found.append(np.array([one], np.uint64))
        else:
            found.append(code[:0])
    return found
