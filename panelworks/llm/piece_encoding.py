"""SentencePiece encoding of merge-type (BPE) vocabularies by backtracking.

Repeated merging is not carried out on the text.  Longest vocabulary matches
from an Aho-Corasick automaton are tried first; a piece may follow another
only if merging the text of the two gives back exactly these two.  Positions
from which the text cannot be completed are marked in a bitfield and never
tried again, so the work is linear in the length.  The result is the one
sequence that merging by rank gives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space in the vocabulary
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"  # letters
NO_RANK = float("-inf")
Options = tuple[tuple[int, int], ...]  # id and length of pieces that begin at one place, longest last


class PieceCodec:
    """Encoder and decoder for one vocabulary, given as the bytes of its model file.

    The vocabulary must have byte fallback, put a space before each text and
    change no other character.
    """

    MOST_CACHED = 600_000

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = vocabulary.eos_id()
        self.id_of: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.byte_id = [0] * 256
        self.bytes_of: list[bytes] = []
        self.matches = ahocorasick.Automaton()
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_id[value] = i
                self.bytes_of.append(bytes([value]))
            elif vocabulary.is_unknown(i):
                self.bytes_of.append(" ⁇ ".encode())
            elif vocabulary.is_control(i) or vocabulary.is_unused(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.id_of[text], self.rank[text] = i, vocabulary.get_score(i)
                self.bytes_of.append(text.encode())
        for text in self.id_of:
            heads = [text[:n] for n in range(1, len(text) + 1)]
            options = tuple((self.id_of[head], len(head)) for head in heads if head in self.id_of)
            self.matches.add_word(text, (len(text) - 1, options))
        self.matches.make_automaton()
        self.text_of = {i: text for text, i in self.id_of.items()}
        self.units = re.compile(self._unit_pattern()).findall
        self.cache: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}  # by (left + 1) * 2^32 + right

    def _unit_pattern(self) -> str:
        """Pattern of the parts of a text that no piece joins: the finest one true of this vocabulary."""
        for pattern in (rf" *[{LATIN}]+| *[^{LATIN} \n]+| +|\n", r" *[^ \n]+| +|\n", r" *[^ ]+| +"):
            units = re.compile(pattern).findall
            if all(len(units(text)) == 1 for text in self.id_of):
                return pattern
        return r"(?s).+"

    def _merged(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours, leftmost first, until none is in the vocabulary."""
        rank, parts = self.rank.get, list(text)
        ranks = [rank(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > NO_RANK:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], NO_RANK)
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps the two pieces apart and whole; ``left`` is -1 at the start."""
        pair = [self.text_of[i] for i in (left, right) if i >= 0]
        if len(self.pairs) > self.MOST_CACHED:
            self.pairs.clear()
        found = self.pairs[(left + 1) << 32 | right] = self._merged("".join(pair)) == pair
        return found

    def _encode_known(self, starts: list[Options]) -> list[int]:
        """Ids for a text of known characters; ``starts`` has the pieces from each position, longest last."""
        n, at = len(starts), 0
        viable = bytearray(b"\1") * (n + 1)
        chosen: list[int] = []
        tried: list[tuple[int, int]] = []  # position and index of each chosen piece
        options, before, known = starts[0], -1, self.pairs.get
        k = len(options) - 1
        while True:
            while k >= 0:
                piece, length = options[k]
                if viable[at + length]:
                    fits = known((before + 1) << 32 | piece)
                    if fits or fits is None and self._compatible(before, piece):
                        break
                k -= 1
            if k >= 0:
                chosen.append(piece)
                tried.append((at, k))
                at += length
                if at == n:
                    return chosen
                options, before = starts[at], piece
                k = len(options) - 1
            else:
                viable[at] = 0
                at, k = tried.pop()
                chosen.pop()
                options, k = starts[at], k - 1
                before = chosen[-1] if chosen else -1

    def _encode_unit(self, unit: str) -> bytes:
        starts: list[Options] = [()] * len(unit)
        for end, (back, options) in self.matches.iter(unit):
            starts[end - back] = options  # longer matches come later
        ids: list[int] = []
        done = 0
        for i, options in enumerate(starts):
            if not options:  # a character outside the vocabulary
                if i > done:
                    ids += self._encode_known(starts[done:i])
                ids += [self.byte_id[b] for b in unit[i].encode()]
                done = i + 1
        if done < len(starts):
            ids += self._encode_known(starts[done:])
        found = array("i", ids).tobytes()
        if len(unit) <= 40:
            if len(self.cache) > self.MOST_CACHED:
                self.cache.clear()
            self.cache[unit] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, without an end id."""
        if not text:
            return np.zeros(0, np.int32)
        cache, encode = self.cache, self._encode_unit
        units = self.units(" " + text.replace(SPACE, " "))
        return np.frombuffer(b"".join([cache.get(u) or encode(u) for u in units]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; control ids are left out."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _read_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) to ids, with the end id last.

    Null texts are empty and have only the end id.  ``model`` is a
    SentencePiece model file of merge type, by default piece_bpe_32k.model in
    TOKENIZER_DIR.  Returns doc_id and ids (array of int).
    """
    content = _read_model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(content)
        end = np.array([codec.end_id], np.int32)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = []
                for text in batch.column("text"):
                    found += codec.encode(text.as_py() or ""), end
                offsets = np.cumsum([0, *map(len, found)])[::2]
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Decode ``encoded`` (doc_id, ids) and return doc_id, ids and text; null ids give an empty text."""
    content = _read_model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(content)
        none = np.zeros(0, np.int32)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                text = [codec.decode(ids.values.to_numpy() if ids.is_valid else none) for ids in batch.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("ids"), pa.array(text, pa.string())], ["doc_id", "ids", "text"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
