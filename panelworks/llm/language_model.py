"""Scores of documents by an n-gram model of the whole corpus (stupid backoff).

The model is a table of n-grams with their counts in all documents,
partitioned by hash.  The n-grams of the documents are joined to that table,
and each document sums the scores of its words.

N-grams take many times the room of the texts they come from.  Both steps
therefore go in passes: each counts a share of all n-grams, or scores a share
of the documents, and its shuffle files are removed before the next begins.

N-grams are keyed by 62 bits of a hash, so that two in a few billion may be
taken for one.  Keys are packed by the bucket of the table that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.chunks import chunk_texts
from panelworks.llm.rows import documents
from panelworks.llm.words import WordReader, mix, runs_of_words, text_slices
from panelworks.session import new_path, shuffles_removed

BACKOFF = 0.4  # factor for each word of context that is given up
# An n-gram is frequent if it makes up more than this share of all words: there are at most
# 100,000 of each length.  Their counts are sent to every task (5 MB at most for three lengths)
# and stay out of the shuffle.
FREQUENT = 1e-5
PASSES = 3
HELD_KEYS = 4_000_000  # keys that a task gathers before it counts them


def _grams(column: pa.Array | pa.ChunkedArray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: keys of the n-grams that end at each word (rows: n; 0 for none), row of each word.

    Keys of single words are odd, all others even.
    """
    reader = WordReader()
    for texts in text_slices(column):
        words = reader.read(texts)
        found = np.zeros((order, len(words.hash)), np.uint64)
        for n in range(1, order + 1):
            code, whole = runs_of_words(words, n)
            at = np.flatnonzero(whole)
            found[n - 1, at + n - 1] = mix(code[at] + np.uint64(n)) & ~np.uint64(3) | np.uint64(1 if n == 1 else 2)
        yield found, words.text + texts.first


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys, so sorted keys are in the order of their buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers with bytes of equal weight side by side: sorted keys and small counts compress well so."""
    return values.view(np.uint8).reshape(len(values), 8).T.tobytes()


def _unpack(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in column.to_pylist()]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _by_bucket(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """One row for each bucket of the sorted ``keys``, with its part of the columns packed."""
    bucket = _bucket(keys, buckets)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    packed = {
        name: pa.array([_pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
        for name, values in columns.items()
    }
    return {"bucket": pa.array(bucket[cuts[:-1]])} | packed


def _look_up(keys: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of ``keys`` in a table sorted by key; 0 for those it lacks."""
    if not len(table):
        return np.zeros(len(keys), np.uint64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, counts[at], np.uint64(0))


def count_ngrams(docs: DataFrame, order: int, least_count: int, buckets: int) -> DataFrame:
    """The count table: for each bucket its n-grams (packed keys and counts) and its number of words.

    N-grams that occur less than ``least_count`` times are left out, and so
    are words that occur once.
    """
    path = new_path(docs.sparkSession, "ngram_counts")
    passes = min(PASSES, buckets)

    def counted(part: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0

            def packed() -> list[pa.RecordBatch]:
                keys, counts = np.unique(_joined(held), return_counts=True)
                return pa.table(_by_bucket(keys, buckets, {"keys": keys, "counts": counts.astype(np.uint64)})).to_batches()

            for batch in batches:
                for codes, _ in _grams(batch.column("text"), order):
                    held.append(codes[(codes > 0) & (_bucket(codes, buckets) % passes == part)])
                    size += len(held[-1])
                    if size >= HELD_KEYS:
                        yield from packed()
                        held, size = [], 0
            yield from packed()

        return count

    def total(table: pa.Table) -> pa.Table:
        keys = _joined(_unpack(table.column("keys")))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=np.uint64(0)))
        keys, counts = keys[first], np.add.reduceat(_joined(_unpack(table.column("counts")))[order], first)
        words = int(counts[keys & np.uint64(1) == 1].sum())
        kept = counts >= min(2, least_count)
        return pa.table({
            "bucket": table.column("bucket")[:1], "words": pa.array([words], pa.int64()),
            "keys": pa.array([_pack(keys[kept])], pa.binary()), "counts": pa.array([_pack(counts[kept])], pa.binary()),
        })

    schema = "bucket long, words long, keys binary, counts binary"
    for part in range(passes):
        parts = docs.select("text").mapInArrow(counted(part), "bucket long, keys binary, counts binary")
        with shuffles_removed(docs.sparkSession):
            parts.groupBy("bucket").applyInArrow(total, schema).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def frequent_ngrams(table: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of the n-grams that occur more than ``least`` times."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = (_joined(_unpack(batch.column(name))) for name in ("keys", "counts"))
            kept = counts > least
            yield pa.record_batch({"key": keys[kept].view(np.int64), "count": counts[kept].view(np.int64)})

    found = table.select("keys", "counts").mapInArrow(chosen, "key long, count long").toArrow()
    keys, counts = (found.column(name).to_numpy().view(np.uint64) for name in ("key", "count"))
    order = np.argsort(keys)
    return keys[order], counts[order]


def score_documents(docs: DataFrame, order: int = 3, least_count: int = 2) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by n-grams of up to ``order`` words.

    A word scores the relative frequency after its context, if the two occur
    together ``least_count`` times or more in all documents; else the context
    loses a word, at a factor of 0.4, down to the frequency of the word alone.
    Returns doc_id, n_words, log_score (sum of natural logarithms) and
    mean_score (per word; null for null, empty and blank texts).

    Texts are read whole, whatever their length.  Rows without a doc_id are
    left out, rows that share one are scored together in one row, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = documents(docs)
    chunked, chunks = chunk_texts(docs)
    table = count_ngrams(docs, order, least_count, chunks)
    words = table.agg(F.sum("words")).first()[0] or 1
    frequent = frequent_ngrams(table, FREQUENT * words)

    def asked(table: pa.Table) -> pa.Table:
        keys = np.sort(_joined([codes[codes > 0] for codes, _ in _grams(table.column("text"), order)]))
        keys = keys[np.diff(keys, prepend=np.uint64(0)) > 0]
        keys = keys[_look_up(keys, *frequent) == 0]
        rows = _by_bucket(keys, chunks, {"keys": keys})
        return pa.table({"chunk": pa.array(np.full(len(rows["bucket"]), table.column("chunk")[0].as_py()))} | rows)

    def answered(questions: pa.Table, table: pa.Table) -> pa.Table:
        known = [_joined(_unpack(table.column(name))) for name in ("keys", "counts")]
        counts = [_pack(_look_up(keys, *known)) for keys in _unpack(questions.column("keys"))]
        return pa.table({
            "chunk": questions.column("chunk"), "bucket": questions.column("bucket"), "counts": pa.array(counts, pa.binary())
        })

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = list(_grams(table.column("text"), order))
        codes = np.concatenate([codes for codes, _ in grams], axis=1)
        row = np.concatenate([row for _, row in grams])
        # Each distinct key gets its count, then each place the count of its key; 0 where there is no n-gram.
        place = np.argsort(codes, axis=None)
        keys = codes.ravel()[place]
        new = np.diff(keys, prepend=np.uint64(0)) > 0
        counts = _look_up(keys[new], *frequent)
        counts[counts == 0] = _joined(_unpack(answers.sort_by("bucket").column("counts")))
        count = np.zeros(codes.size)
        count[place] = np.append(np.uint64(0), counts)[np.cumsum(new)]
        count = count.reshape(codes.shape)
        longest = (codes > 0).sum(axis=0)
        score = np.log(np.maximum(1, count[0]) / words) + np.log(BACKOFF) * (longest - 1)
        for n in range(2, order + 1):
            at = np.flatnonzero(count[n - 1] >= least_count)
            context = np.maximum(1, count[n - 2, at - 1])
            score[at] = np.log(count[n - 1, at] / context) + np.log(BACKOFF) * (longest[at] - n)
        n_words = np.bincount(row, minlength=table.num_rows)
        total = np.bincount(row, score, table.num_rows)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": n_words, "log_score": total})

    path, schema = new_path(spark, "document_scores"), "doc_id long, n_words long, log_score double"
    passes = min(PASSES, chunks)
    for part in range(passes):
        by_chunk = chunked.where(F.col("chunk") % passes == part).groupBy("chunk")
        answers = (
            by_chunk.applyInArrow(asked, "chunk long, bucket long, keys binary").groupBy("bucket")
            .cogroup(table.groupBy("bucket")).applyInArrow(answered, "chunk long, bucket long, counts binary")
        )
        with shuffles_removed(spark):
            by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(scored, schema).write.mode("append").parquet(path)
    return (
        spark.read.schema(schema).parquet(path)
        .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
        .withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
    )
