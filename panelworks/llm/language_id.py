"""Language identification by naive Bayes over hashed character n-grams.

Texts become code points, letters in lower case and everything else one
blank.  Runs of one to three characters are hashed to a fixed number of
features.  Learning counts features per language as a Spark aggregation; the
model is one matrix of log-probabilities, languages by features, that is
small enough to send to every task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.words import Texts, mix, text_slices

ORDERS = (1, 2, 3)
FEATURES = 1 << 15
UNKNOWN = "und"  # code for text without a language


class Features:
    """Character n-gram features of many texts at once."""

    def __init__(self):
        # Lower-case letter for each code point of the basic plane, 0 for all that is no letter.
        self.letter = np.zeros(1 << 16, np.uint64)
        for c in map(chr, range(1 << 16)):
            if c.isalpha():
                self.letter[ord(c)] = ord(c.lower()[0])

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Letters (0 for others) and the offsets of the texts in them."""
        points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        begins = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
        letters = self.letter[np.minimum(points, 0xFFFF)]
        for i in np.flatnonzero(points > 0xFFFF):
            letters[i] = points[i] if chr(points[i]).isalpha() else 0
        return letters, begins[texts.offsets]

    def hashed(self, letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each order the feature from each position; those that would leave their text are FEATURES."""
        code = np.zeros(len(letters), np.uint64)
        for n in range(1, max(ORDERS) + 1):
            code = code * np.uint64(0x110001)
            code[: len(code) - n + 1] += letters[n - 1 :] + np.uint64(1)
            if n in ORDERS:
                feature = (mix(code) % np.uint64(FEATURES)).astype(np.int32)
                for back in range(1, n):
                    ends = offsets[1:] - back
                    feature[ends[ends >= offsets[:-1]]] = FEATURES
                yield feature


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each feature (and 0 for none) in each language, and of each language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def learn_languages(labelled: DataFrame, most_documents: int = 20_000) -> LanguageModel:
    """Learn from (text, lang); rows with a null in either do not count.

    More than ``most_documents`` are thinned to about that number by a hash of
    the text, which is all that a model of this size can use.
    """
    labelled = labelled.select("text", "lang").dropna()
    share = min(1.0, most_documents / max(1, labelled.count()))
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(FEATURES + 2, np.int64))
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for texts in text_slices(batch.column("text")):
                letters, offsets = features.read(texts)
                for found in features.hashed(letters, offsets):
                    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                        counts[langs[texts.first + i]][:-1] += np.bincount(found[a:b], minlength=FEATURES + 1)
                for lang in langs[texts.first : texts.last]:
                    counts[lang][-1] += 1
        for lang, row in counts.items():
            some = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(row[some])], ["lang", "feature", "n"]
            )

    rows = (
        labelled.mapInArrow(count, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((FEATURES + 2, len(languages)))
    counts[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    weights = np.log(counts[:FEATURES] + 0.5)
    weights -= np.log(np.exp(weights).sum(axis=0, keepdims=True))
    documents = counts[-1]
    return LanguageModel(
        [str(x) for x in languages],
        np.vstack([weights, np.zeros(len(languages))]).astype(np.float32),
        np.log(documents / documents.sum()) if len(languages) else documents,
    )


def _predicted(model: LanguageModel, evidence: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        size = 4_000_000 // max(4, len(model.languages))
        for batch in batches:
            for texts in text_slices(batch.column("text"), size):
                letters, offsets = features.read(texts)
                n = len(offsets) - 1
                sums = np.zeros((n, len(model.languages)))
                full = np.flatnonzero(np.diff(offsets))
                for found in features.hashed(letters, offsets):
                    if len(full):
                        sums[full] += np.add.reduceat(model.weights[found], offsets[full], axis=0, dtype=np.float64)
                grams = np.maximum(1, np.diff(offsets)) * len(ORDERS)
                known = np.append(0, np.cumsum(letters > 0))[offsets]
                lettered = np.diff(known) > 0
                # Neighbouring n-grams are not independent: a long text counts as so many at most.
                scores = sums * np.minimum(1, evidence / grams)[:, None] + model.prior
                best = scores.argmax(axis=1) if len(model.languages) else np.zeros(n, int)
                lettered &= len(model.languages) > 0
                sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1).clip(1)
                langs = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, n),
                        pa.array(langs, pa.string()),
                        pa.array(np.where(lettered, sure, 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, evidence: int = 200) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text), from the text alone.

    Returns doc_id, lang_pred (``und`` for null and for text without a letter,
    or if nothing was learned) and score (its probability, 0 for ``und``).  A
    text counts as ``evidence`` n-grams at most, so that long mixed texts
    don't get a probability of 1.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predicted(model, evidence), "doc_id long, lang_pred string, score double"
    )
