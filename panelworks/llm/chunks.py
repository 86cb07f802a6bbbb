"""Chunks of documents that put questions to hash buckets.

Some operators must know for every n-gram or window of a text what the whole
corpus has of it.  Texts are dealt in chunks of some megabytes; a chunk sends
each bucket its distinct keys, packed in one row, and the bucket answers in
one row.  A key is sent once for a chunk however often it occurs there, so
very common keys need no special care.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 6_000_000


def chunk_texts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` (doc_id, text) with a ``chunk`` of about so many bytes for each, and the number of chunks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))), chunks


def by_bucket(bucket: np.ndarray, chunk: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each bucket: its entries of the columns, packed."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(bucket) else np.zeros(1, int)
    packed = {
        name: pa.array([values[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
        for name, values in columns.items()
    }
    buckets = bucket[order[cuts[:-1]]].astype(np.int64)
    return pa.table({"bucket": pa.array(buckets), "chunk": pa.array(np.full(len(buckets), chunk, np.int64))} | packed)


def unpacked(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
