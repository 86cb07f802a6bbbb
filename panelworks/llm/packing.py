"""Packing of tokenised examples into training sequences.

Vector bin packing: a sequence has limits on tokens, on segments (pieces of
examples) and on tokens that bear loss.  It is filled by the dot-product
heuristic: of the waiting examples that fit, the one whose needs point most
in the direction of the room that is left goes in.  When no whole example
fits, one is cut to fill the rest.  Tasks pack their own rows and hold only a
bounded pool of examples, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern that belongs to the published byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}  # its one token that is never split or merged


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens of a sequence."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Example:
    """An example from id ``start`` on, of ``total`` ids; loss counts from id ``loss_from``.  ``ids`` are those that still wait."""

    doc_id: int
    ids: np.ndarray
    start: int
    loss_from: int
    total: int

    def loss(self, length: int | None = None) -> int:
        end = self.total if length is None else self.start + length
        return max(0, end - max(self.start, self.loss_from))

    def take(self, length: int) -> bytes:
        taken, self.ids = self.ids[:length].tobytes(), self.ids[length:]
        self.start += length
        return taken

    def __len__(self) -> int:
        return len(self.ids)


class Packer:
    """Packs examples as they come; holds at most ``pool`` of them."""

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 2048):
        self.limits, self.pool, self.sequence = limits, pool, first_sequence
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Example] = []
        self.needs = np.zeros((2 * pool + 2, 3))
        self.pieces: list[tuple] = []

    def add(self, example: Example) -> None:
        while len(example) >= self.limits.tokens and self._longest(example, self.full) == self.limits.tokens:
            self._place(example, self.limits.tokens, 0)
            self.sequence += 1
        if len(example):
            self._wait(example)
        if len(self.waiting) >= 2 * self.pool:
            while len(self.waiting) > self.pool:
                self._fill()

    def finish(self) -> None:
        while self.waiting:
            self._fill()

    def _wait(self, example: Example) -> None:
        example.ids = example.ids.copy()  # lets go of the ids that are packed
        self.needs[len(self.waiting)] = len(example), 1, example.loss()
        self.waiting.append(example)

    def _take(self, i: int) -> Example:
        example, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i] = last
            self.needs[i] = self.needs[len(self.waiting)]
        return example

    def _longest(self, example: Example, room: np.ndarray) -> int:
        """Most ids of the example that the room takes."""
        free = max(0, example.loss_from - example.start)
        return int(min(len(example), room[0], free + room[2]))

    def _place(self, example: Example, length: int, offset: int) -> None:
        start = example.start
        self.pieces.append((
            example.doc_id, start, length, example.take(length), example.total, self.sequence, offset
        ))

    def _fill(self) -> None:
        """Pack one sequence from the waiting examples."""
        room = self.full.copy()
        chosen: list[tuple[Example, int]] = []
        while self.waiting and room[0] > 0 and room[1] > 0:
            needs = self.needs[: len(self.waiting)]
            fits = (needs <= room).all(axis=1)
            score = (needs / self.full) @ (room / self.full)
            best = int(np.argmax(np.where(fits, score, -1)))
            if fits[best]:
                example = self._take(best)
                length = len(example)
            else:  # no whole one fits: cut the longest
                example = self._take(int(np.argmax(needs[:, 0])))
                length = self._longest(example, room)
            if length:
                chosen.append((example, length))
                room -= length, 1, example.loss(length)
            if length < len(example):
                break
        self._write(chosen)
        if chosen and len(chosen[-1][0]):
            self._wait(chosen[-1][0])

    def _write(self, chosen: list[tuple[Example, int]]) -> None:
        """A full sequence as it is; a short one in parts of a power of two each, which need no padding."""
        total = sum(n for _, n in chosen)
        size = total if total == self.limits.tokens else 1 << total.bit_length() - 1
        offset = 0
        for example, length in chosen:
            while length:
                n = min(length, size - offset)
                self._place(example, n, offset)
                length, offset = length - n, offset + n
                if offset == size:
                    total, offset = total - size, 0
                    self.sequence += 1
                    size = 1 << max(0, total.bit_length() - 1)


class Coder:
    """Byte-level tokeniser for texts of any kind.

    The split pattern fails on very long white space.  All of it but its last
    character is one unit, so it is cut out and encoded on its own.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.texts = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s++", mergeable_ranks=ranks, special_tokens={})
        self.long_blank = regex.compile(r"\p{White_Space}{10000,}(?=\P{White_Space}|\Z)")

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        if len(text) >= 10_000:
            for blank in self.long_blank.finditer(text):
                end = blank.end() if blank.end() == len(text) else blank.end() - 1
                ids += self.texts.encode(text[at : blank.start()], allowed_special="all")
                ids += self.blanks.encode_ordinary(text[blank.start() : end])
                at = end
        return ids + self.texts.encode(text[at:], allowed_special="all")


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level vocabulary: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def _packed(ranks: dict[bytes, int], limits: Limits, end_id: int):
    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ranks)
        packer = None
        for batch in batches:
            for doc_id, prompt, text, task in zip(*(batch.column(c) for c in ("doc_id", "prompt", "text", "task")), strict=True):
                if packer is None:
                    packer = Packer(limits, task.as_py() << 40)
                asked = coder.encode(prompt.as_py() or "")
                ids = np.array([*asked, *coder.encode(text.as_py() or ""), end_id], np.uint32)
                packer.add(Example(doc_id.as_py(), ids, 0, len(asked), len(ids)))
                if len(packer.pieces) >= 2000:
                    yield rows(packer.pieces)
                    packer.pieces = []
        if packer:
            packer.finish()
            if packer.pieces:
                yield rows(packer.pieces)

    return run


def pack_examples(
    docs: DataFrame, vocabulary: str | None = None, limits: Limits = Limits(), end_id: int = 1, prompt: str | None = None
) -> DataFrame:
    """Tokenise documents and pack them into sequences.

    ``docs`` has doc_id (long) and text; other columns are ignored, except the
    one that ``prompt`` names: text that comes first and bears no loss.  Texts
    may have any length; repeated rows are packed as often as they occur, and
    an empty table gives no pieces.  Null texts are empty; each document ends with
    ``end_id``, so an empty one has one token.  ``vocabulary`` is a file of
    byte-level tokens, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    The string <|endoftext|> in a text is the special token of that name.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id and
    offset (place in its sequence).  Sequences are full, or have a power of
    two of tokens, unless a limit other than that on tokens holds them.
    """
    if vocabulary is None:
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col(prompt) if prompt else F.lit("")).cast("string").alias("prompt"),
        "text",
        F.spark_partition_id().cast("long").alias("task"),
    )
    return rows.mapInArrow(
        _packed(load_ranks(vocabulary), limits, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
