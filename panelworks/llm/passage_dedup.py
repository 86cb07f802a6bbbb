"""Passages that repeat across documents, removed from all but the first.

A window of consecutive words counts as repeated if the same words begin in
a document with a smaller doc_id.  Windows are gathered like super-k-mers:
every window has a minimiser, the least hash of its short word runs, and
consecutive windows mostly share it.  They travel as one packed string to
the bucket of their minimiser, where sorting finds equal windows.

Three steps share one distribution of the texts in chunks of documents:

1. Each chunk tells the buckets its distinct minimisers.  A window can only
   repeat if its minimiser occurs in two documents.
2. Each chunk sends the windows of such minimisers, each distinct one once
   with its first document.  Buckets answer with the windows that begin
   earlier in another chunk.
3. Each chunk removes the words of windows that repeat in it or were answered.

A chunk sends a window or minimiser once however often it occurs, and windows
of very common minimisers are spread over the buckets by their own hash, so no
bucket grows with a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelworks.llm.chunks import by_bucket, chunk_texts, unpacked
from panelworks.llm.rows import documents
from panelworks.llm.words import Texts, WordReader, Words, runs_of_words, text_slices

MINIMISER_WORDS = 8
COMMON = 10_000  # runs of windows with one minimiser, above which they are spread over the buckets


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    least, done = values, 1
    while 2 * done <= width:  # least of twice as many values in each step
        least = np.minimum(least[: len(least) - done], least[done:])
        done *= 2
    return np.minimum(least[:n], least[width - done : width - done + n])


class Windows:
    """Windows of ``width`` words of the texts of one chunk."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table.combine_chunks().sort_by("doc_id")
        self.ids = self.table.column("doc_id").to_numpy()
        self.width, self.reader = width, WordReader()

    def slices(self) -> Iterator[tuple[Texts, Words]]:
        for texts in text_slices(self.table.column("text")):
            yield texts, self.reader.read(texts)

    def read(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, minimiser and row of every window, in the order of doc_id and position."""
        found = []
        for texts, words in self.slices():
            code, whole = runs_of_words(words, self.width)
            short, _ = runs_of_words(words, MINIMISER_WORDS)
            at = np.flatnonzero(whole)
            least = least_in_windows(short, self.width - MINIMISER_WORDS + 1)
            found.append((code[at], least[at], words.text[at] + texts.first))
        if not found:
            none = np.zeros(0, np.uint64)
            return none, none, none.astype(np.int64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _first_of_each(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position of each distinct value, and for every position the first with its value."""
    _, first, inverse = np.unique(values, return_index=True, return_inverse=True)
    return first, first[inverse]


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove words that lie in windows of ``width`` words found in an earlier document.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.
    Words are compared as they are.  All windows are judged on the given
    texts, not on what is left of them; repetition within one document stays.
    Returns doc_id, n_words, n_removed and text: the given text if nothing was
    removed (null stays null), else the remaining stretches as they stood,
    joined by spaces.
    """
    chunked, chunks = chunk_texts(documents(docs))
    buckets = np.uint64(chunks)

    def minimisers(table: pa.Table) -> pa.Table:
        _, least, row = Windows(table, width).read()
        # Of consecutive windows with one minimiser, the first stands for all.
        run = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
        least, row = least[run], row[run]
        keys, first, n = np.unique(least, return_index=True, return_counts=True)
        order = np.argsort(least, kind="stable")
        last = order[np.cumsum(n) - 1] if len(n) else order
        several = row[first] != row[last]
        return by_bucket(
            (keys % buckets).astype(np.int64),
            table.column("chunk")[0].as_py(),
            {"keys": keys, "several": several, "runs": n.astype(np.int64)},
        )

    def shared_minimisers(table: pa.Table) -> pa.Table:
        keys, several = unpacked(table, "keys", np.uint64), unpacked(table, "several", bool)
        values, inverse, n = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        runs = np.bincount(inverse, np.concatenate(unpacked(table, "runs", np.int64)), len(values))
        shared = (n[inverse] > 1) | np.concatenate(several)
        common = runs[inverse] > COMMON
        answers: dict[str, list[bytes]] = {"keys": [], "common": []}
        ends = np.cumsum([0, *map(len, keys)])
        for sent, a, b in zip(keys, ends[:-1], ends[1:], strict=True):
            answers["keys"].append(sent[shared[a:b]].tobytes())
            answers["common"].append(common[a:b][shared[a:b]].tobytes())
        return pa.table({"chunk": table.column("chunk")} | {k: pa.array(v, pa.binary()) for k, v in answers.items()})

    def windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.concatenate([np.zeros(0, np.uint64), *unpacked(answers, "keys", np.uint64)])
        if table.num_rows == 0 or len(shared) == 0:
            return by_bucket(np.zeros(0, np.int64), 0, {"windows": shared[:0], "first": shared[:0]})
        found = Windows(table, width)
        code, least, row = found.read()
        some = np.flatnonzero(np.isin(least, shared))
        code, least, row = code[some], least[some], row[some]
        first, _ = _first_of_each(code)
        code, least, row = code[first], least[first], row[first]
        common = np.concatenate(unpacked(answers, "common", bool))
        place = np.where(np.isin(least, shared[common]), code, least) % buckets
        return by_bucket(place.astype(np.int64), key[0].as_py(), {"windows": code, "first": found.ids[row]})

    def earlier_elsewhere(table: pa.Table) -> pa.Table:
        sent, first = unpacked(table, "windows", np.uint64), unpacked(table, "first", np.int64)
        values, inverse = np.unique(np.concatenate(sent), return_inverse=True)
        every = np.concatenate(first)
        least = np.full(len(values), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, every)
        repeated = np.split(least[inverse] < every, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table({
            "chunk": table.column("chunk"),
            "windows": pa.array([s[r].tobytes() for s, r in zip(sent, repeated, strict=True)], pa.binary()),
        })

    def cleaned(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *unpacked(answers, "windows", np.uint64)])
        found = Windows(table, width)
        code, _, row = found.read()
        _, first = _first_of_each(code)
        repeated = (found.ids[row[first]] < found.ids[row]) | np.isin(code, elsewhere)
        bad = {}
        starts = np.searchsorted(row, np.arange(table.num_rows + 1))
        for i in np.unique(row[repeated]):
            bad[int(i)] = np.flatnonzero(repeated[starts[i] : starts[i + 1]])
        totals, removed, changed = [], [], {}
        for texts, words in found.slices():
            bounds = words.bounds(texts.last - texts.first)
            for i in range(texts.last - texts.first):
                a, b = bounds[i], bounds[i + 1]
                totals.append(int(b - a))
                at = bad.get(texts.first + i)
                if at is None:
                    removed.append(0)
                    continue
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + width, -1)
                keep = np.cumsum(change[:-1]) == 0
                removed.append(int(len(keep) - keep.sum()))
                changed[texts.first + i] = _joined(texts, words.start[a:b], words.end[a:b], keep)
        text = found.table.column("text").to_pylist()
        for i, new in changed.items():
            text[i] = new
        return pa.table({
            "doc_id": pa.array(found.ids), "n_words": pa.array(totals, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "text": pa.array(text, pa.string()),
        })

    by_chunk = chunked.groupBy("chunk")
    shared = (
        by_chunk.applyInArrow(minimisers, "bucket long, chunk long, keys binary, several binary, runs binary")
        .groupBy("bucket").applyInArrow(shared_minimisers, "chunk long, keys binary, common binary")
    )
    repeated = (
        by_chunk.cogroup(shared.groupBy("chunk"))
        .applyInArrow(windows, "bucket long, chunk long, windows binary, first binary")
        .groupBy("bucket").applyInArrow(earlier_elsewhere, "chunk long, windows binary")
    )
    return by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(
        cleaned, "doc_id long, n_words long, n_removed long, text string"
    )


def _joined(texts: Texts, start: np.ndarray, end: np.ndarray, keep: np.ndarray) -> str:
    """The stretches of kept words as they stand in the text, joined by spaces."""
    cuts = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=0, append=0))
    parts = [texts.data[start[a] : end[b - 1]].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
    return b" ".join(parts).decode("utf-8")
