"""Exact duplicates by counting quotient filters.

Every document's normalised text (white space removed) gets a fingerprint,
split into a quotient and a remainder.  Each task stores its fingerprints in
a counting quotient filter: per quotient a run of sorted remainders with
counts, held as two bitmaps and two arrays.  A part with few runs lists their
quotients instead of a bitmap, so filters grow with the documents of a task and
not with the whole range of quotients.  Filters of the same quotient
range merge without loss by merging their sorted runs.  Only documents whose
fingerprint has a total count above one go on to a comparison of their
bytes; all others are unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.rows import documents, stored
from panelworks.llm.words import SPACES

REMAINDER_BITS = 32
RANGE_BITS = 16  # quotients in one part of a filter, as a power of two
LARGE_SHARE = 1000  # a group is large if it has more than one in this many rows
BITMAP_BYTES = 2**RANGE_BITS // 8
FILTER = "part long, occupied binary, run_ends binary, remainders binary, counts binary"


def pack_filter(prints: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Quotient filter of sorted distinct fingerprints that share their part.

    ``occupied`` has a bit per quotient that has a run, or lists these
    quotients in 16 bits each where that is shorter; ``run_ends`` has a bit per
    slot that ends a run; slots hold remainders in ascending order.
    """
    quotient = (prints >> np.uint64(REMAINDER_BITS)) & np.uint64(2**RANGE_BITS - 1)
    run_ends = np.append(quotient[1:] != quotient[:-1], True)
    occupied = quotient[run_ends].astype(np.uint16)
    if occupied.nbytes >= BITMAP_BYTES:
        bits = np.zeros(2**RANGE_BITS, bool)
        bits[occupied] = True
        occupied = np.packbits(bits)
    return {
        "occupied": occupied.tobytes(),
        "run_ends": np.packbits(run_ends).tobytes(),
        "remainders": prints.astype(np.uint32).tobytes(),
        "counts": counts.astype(np.uint32).tobytes(),
    }


def unpack_filter(part: int, row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts that ``pack_filter`` stored."""
    remainders = np.frombuffer(row["remainders"], np.uint32).astype(np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(row["run_ends"], np.uint8))[: len(remainders)])
    if len(row["occupied"]) < BITMAP_BYTES:
        quotients = np.frombuffer(row["occupied"], np.uint16)
    else:
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8)))
    quotient = np.repeat(quotients.astype(np.uint64), np.diff(ends, prepend=-1)) + np.uint64(part << RANGE_BITS)
    return quotient << np.uint64(REMAINDER_BITS) | remainders, np.frombuffer(row["counts"], np.uint32)


def merge_counts(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints and add up the counts of equal ones."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        digest = [hashlib.sha256(t.as_buffer().to_pybytes().translate(None, SPACES)).digest() for t in text]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digest, pa.binary())], ["doc_id", "digest"]
        )


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        new = batch.column("fingerprint").to_numpy().view(np.uint64)
        prints, counts = merge_counts(
            np.concatenate([prints, new]), np.concatenate([counts, np.ones(len(new), np.int64)])
        )
    parts = (prints >> np.uint64(REMAINDER_BITS + RANGE_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1)) if len(parts) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        row = {"part": int(parts[a])} | pack_filter(prints[a:b], counts[a:b])
        yield pa.RecordBatch.from_pylist([row], pa.schema(
            [("part", pa.int64())] + [(k, pa.binary()) for k in ("occupied", "run_ends", "remainders", "counts")]
        ))


def _repeated(table: pa.Table) -> pa.Table:
    """Merge the filters of one part and return fingerprints counted more than once, with their counts."""
    read = [unpack_filter(row["part"], row) for row in table.to_pylist()]
    prints, counts = merge_counts(*(np.concatenate(x) for x in zip(*read, strict=True)))
    return pa.table({"fingerprint": prints[counts > 1].view(np.int64), "copies": counts[counts > 1]})


def _with_groups(rows: DataFrame, groups: DataFrame, key: str, total: int, how: str) -> DataFrame:
    """Join the groups (key, copies, ...) to the ``total`` rows without gathering a large group in one task.

    Groups with more than a thousandth of all rows, fewer than a thousand of
    them, are sent to every task; only the rows of the others are shuffled.
    """
    is_large = F.col("copies") * LARGE_SHARE > total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(groups.where(~is_large), key, how))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing white space.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.
    Null counts as an empty text, so null, empty and blank texts form one
    group.  Of each group the document with the most characters stays, of
    these the one with the smallest doc_id.  Returns one row per document:
    doc_id, keep_id (the document that stays), group_size, kept, and digest
    (SHA-256 of the normalised text).  An empty table gives an empty result.
    """
    docs = documents(docs)
    digests = stored(docs.mapInArrow(_digests, "doc_id long, digest binary"))
    total = digests.count()
    # Quotients as many as documents (up to 2^31) keep runs short.
    size = min(31, max(RANGE_BITS, total.bit_length())) + REMAINDER_BITS
    fingerprint = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    prints = digests.select("doc_id", F.shiftrightunsigned(fingerprint, 64 - size).alias("fingerprint"))
    repeated = stored(
        prints.select("fingerprint").mapInArrow(_filters, FILTER)
        .groupBy("part").applyInArrow(_repeated, "fingerprint long, copies long")
    )
    suspects = _with_groups(prints, repeated, "fingerprint", total, "inner").select("doc_id")
    normal = F.translate(F.coalesce("text", F.lit("")), SPACES.decode(), "")
    # Bytes are compared here: rows fall in one group only if their whole texts are equal.
    groups = stored(
        docs.join(suspects, "doc_id", "left_semi")
        .select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), normal.alias("normal"))
        .groupBy("normal")
        .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus"))).alias("best"), F.count("*").alias("copies"))
        .select(F.unhex(F.sha2("normal", 256)).alias("digest"), (-F.col("best.minus")).alias("keep_id"), "copies")
    )
    return _with_groups(digests, groups, "digest", total, "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "digest",
    )
