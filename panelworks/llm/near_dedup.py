"""Near-duplicate documents by MinHash and exact confirmation.

Each document's set of word shingles gets a one-permutation MinHash
signature: one hash per shingle, its leading bits choose a bin, and each bin
keeps its least hash.  Bins that stay empty copy a bin chosen by a hash of
their own number (optimal densification), so that signatures of short
documents compare as well as those of long ones.  Bands of four bins are
bucket keys.  In a small bucket all documents are paired.  In a large one each
is paired with the bucket's centre (the member that shares most buckets with
others) and with its neighbours in two orders by further bands, so a bucket of
n documents gives fewer than 3n pairs.  Every pair is confirmed on the full
shingle sets, and confirmed links are closed to groups.

Members of large buckets that are still in different groups may be linked too.
Two sets above the threshold must share one of their rarest shingles, so a join
on these finds every such link, and shingles that only one group has are left out.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.graph import connected_components
from panelworks.llm.rows import documents, stored
from panelworks.llm.words import WordReader, mix, shingle_sets, text_slices
from panelworks.session import scratch_root

ROWS = 4  # bins in a band
SMALL = 6  # members of a bucket up to which all pairs are no more than a star and two chains
BIN_BITS = 18  # shingles are counted by the leading bits of their hash: 2 MB, whatever the size of the corpus
PARTS = 64  # in which these counts are added up


def band_count(percent: int, missed: float = 1e-5) -> int:
    """Bands needed so that a pair at the threshold shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-((percent / 100) ** ROWS)))


class Signer:
    """One-permutation MinHash signatures of ``bands`` bands."""

    TRIES = 64

    def __init__(self, bands: int):
        self.bands, self.bins = bands, bands * ROWS
        tries = np.arange(self.bins * self.TRIES, dtype=np.uint64).reshape(self.TRIES, self.bins)
        self.donor = (mix(tries + np.uint64(99)) % np.uint64(self.bins)).astype(np.int64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Least shingle of each bin; ``shingles`` is sorted and not empty."""
        bin_of = ((shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        filled, first = np.unique(bin_of, return_index=True)
        least = np.zeros(self.bins, np.uint64)
        least[filled] = shingles[first]
        if len(filled) < self.bins:
            full = np.zeros(self.bins, bool)
            full[filled] = True
            empty = np.flatnonzero(~full)
            for donors in self.donor:
                given = full[donors[empty]]
                least[empty[given]] = least[donors[empty[given]]]
                empty = empty[~given]
                if not len(empty):
                    break
            # Very small sets may leave bins after all tries: rank their few shingles per bin.
            for i in empty:
                least[i] = shingles[np.argmin(mix(shingles + np.uint64(i)))]
        return least

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        rows = self.signature(shingles).reshape(self.bands, ROWS)
        key = np.arange(self.bands, dtype=np.uint64)
        for j in range(ROWS):
            key = mix(key * np.uint64(WordReader.BASE) + rows[:, j])
        return key.view(np.int64)


def _signed(words_per_shingle: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, signer = WordReader(lower=True), Signer(bands)
        none = np.zeros(0, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = shingle_sets(reader.read(texts), texts.last - texts.first, words_per_shingle)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([signer.band_keys(s) if len(s) else none for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent rows with the same key, in sorted rows (key, node, size)."""
    last = None
    for batch in batches:
        key, node, size = (batch.column(c).to_numpy() for c in ("key", "node", "size"))
        if last is not None:
            key, node, size = (np.concatenate(x) for x in zip(last, (key, node, size), strict=True))
        if len(key) == 0:
            continue
        last = key[-1:], node[-1:], size[-1:]
        same = key[1:] == key[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (node[:-1][same], node[1:][same], size[:-1][same], size[1:][same])],
            ["x", "y", "x_size", "y_size"],
        )


def candidate_pairs(signed: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a < b) of nodes to confirm, from (node, size, bands), and the members (node, size) of large buckets."""
    spark = signed.sparkSession
    rows = signed.select("node", "size", "bands", F.posexplode("bands").alias("i", "key")).select(
        "node",
        "size",
        "key",
        F.expr("bands[(i + 1) % size(bands)]").alias("next"),
        F.expr("bands[(i + size(bands) div 2) % size(bands)]").alias("far"),
    )
    counts = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(rows.join(counts, "key"))
    weight = shared.groupBy("node").agg(F.sum(F.log("n")).alias("weight"))
    small, large = shared.where(F.col("n") <= SMALL), shared.where(F.col("n") > SMALL)
    every = small.select("key", F.col("node").alias("x"), F.col("size").alias("x_size")).join(
        small.select("key", F.col("node").alias("y"), F.col("size").alias("y_size")), "key"
    ).where("x < y")
    centres = (
        large.join(weight, "node")
        .groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("node")).alias("minus"), "size")).alias("c"))
        .select("key", (-F.col("c.minus")).alias("x"), F.col("c.size").alias("x_size"))
    )
    star = large.join(centres, "key").select(
        "x", F.col("node").alias("y"), "x_size", F.col("size").alias("y_size")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def chain(by: str) -> DataFrame:
        return (
            large.select("key", by, "node", "size")
            .repartitionByRange(parts, "key", by, "node")
            .sortWithinPartitions("key", by, "node")
            .select("key", "node", "size")
            .mapInArrow(_neighbours, "x long, y long, x_size long, y_size long")
        )

    pairs = (
        star.union(chain("next"))
        .union(chain("far"))
        .union(every.drop("key").select("x", "y", "x_size", "y_size"))
        .where("x <> y")
        .where(100 * F.least("x_size", "y_size") >= percent * F.greatest("x_size", "y_size"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    return pairs, large.select("node", "size").distinct()


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, words_per_shingle: int) -> np.ndarray:
    """Size of each bin of hashes: the shingles of every text that fall into it, each once for a text."""
    size = (1 << BIN_BITS) // PARTS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = WordReader(lower=True), np.zeros(1 << BIN_BITS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = shingle_sets(reader.read(texts), texts.last - texts.first, words_per_shingle)
                counts += np.bincount(_bins(np.concatenate(sets)), minlength=len(counts))
        yield packed(enumerate(counts.reshape(PARTS, size)))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(*batch.columns, strict=True):
                found[part.as_py()] = found.get(part.as_py(), 0) + np.frombuffer(n.as_buffer(), np.int64)
        yield packed(found.items())

    def packed(parts: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows = [{"part": part, "n": n.tobytes()} for part, n in parts]
        return pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int32(), "n": pa.binary()}))

    schema = "part int, n binary"
    total = docs.select("text").mapInArrow(counted, schema).repartition("part").mapInArrow(added, schema).toArrow()
    counts = np.zeros((PARTS, size), np.int64)
    for part, n in zip(*total.columns, strict=True):
        counts[part.as_py()] = np.frombuffer(n.as_buffer(), np.int64)
    return counts.ravel()


def _rarest(words_per_shingle: int, percent: int, counts: np.ndarray):
    """Rarest shingles of each text, one of which any set above the threshold shares; ``rest`` counts from each on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = shingle_sets(reader.read(texts), texts.last - texts.first, words_per_shingle)
                found, rest = [], []
                for s in sets:
                    order = np.argsort(counts[_bins(s)], kind="stable")
                    first = len(s) + percent * -len(s) // 100 + 1
                    found.append(s[order[:first]])
                    rest.append(len(s) - np.arange(first))
                nodes = batch.column("node").to_numpy()[texts.first : texts.last]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(found).view(np.int64)),
                        pa.array(np.repeat(nodes, [len(x) for x in found])),
                        pa.array(np.concatenate(rest)),
                    ],
                    ["shingle", "node", "rest"],
                )

    return run


def pairs_across(members: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Pairs (a < b) of ``members`` (node, size, part) of different parts, with all that reach the threshold.

    Shingles are ranked by the counts of their bins over all texts, then by hash.
    The smaller set of a pair needs fewer of its rarest shingles than the
    larger.  Of each shingle's rows the part with most is not paired with
    itself, so the pairs grow with the documents outside it.
    """
    spark = members.sparkSession
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.select("node"), "node")
    counts = shingle_counts(docs, words_per_shingle)
    path = f"{scratch_root(spark)}/rarest/{uuid.uuid4().hex}"
    texts.mapInArrow(_rarest(words_per_shingle, percent, counts), "shingle long, node long, rest long").write.parquet(path)
    rows = spark.read.parquet(path).join(members, "node")
    # Whether the shingle is among those that the smaller set of a pair needs.
    rows = rows.withColumn("first", (100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    mixed = (
        rows.groupBy("shingle")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.max("first").alias("any"))
        .where("low < high and any")
    )
    rows = stored(rows.join(mixed.select("shingle"), "shingle"))
    most = (
        rows.groupBy("shingle", "part").count()
        .groupBy("shingle").agg(F.max(F.struct("count", "part")).alias("most"))
        .select("shingle", F.col("most.part").alias("most"))
    )
    rows = stored(rows.join(most, "shingle").withColumn("outside", F.col("part") != F.col("most")).drop("most"))

    def side(name: str, chosen: DataFrame) -> DataFrame:
        return chosen.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in ("node", "size", "part", "rest")))

    one = rows.where("first")
    pairs = (
        side("x", one.where("outside")).join(side("y", rows), "shingle")
        .union(side("x", one.where("not outside")).join(side("y", rows.where("outside")), "shingle"))
    )
    return (
        pairs.where("x_part <> y_part and (x_size < y_size or x_size = y_size and x_node < y_node)")
        .where(100 * F.col("x_size") >= percent * F.col("y_size"))
        .where((100 + percent) * F.least("x_rest", "y_rest") >= percent * (F.col("x_size") + F.col("y_size")))
        .select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b"))
        .distinct()
    )


def _confirmed(words_per_shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        known: tuple[int, np.ndarray] | None = None  # pairs of one document follow each other
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            sets: list[np.ndarray] = []
            for texts in text_slices(batch.column("b_text")):
                sets += shingle_sets(reader.read(texts), texts.last - texts.first, words_per_shingle)
            keep = np.zeros(len(a), bool)
            for i, other in enumerate(sets):
                if known is None or known[0] != a[i]:
                    (one,) = text_slices(batch.column("a_text").slice(i, 1))
                    known = a[i], shingle_sets(reader.read(one), 1, words_per_shingle)[0]
                both = len(np.intersect1d(known[1], other, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(known[1]) + len(other) - both)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id (long, unique) and text; other columns are ignored.
    A-Z count as a-z.  Returns one row per document: doc_id, n_shingles,
    component_id (smallest doc_id that it reaches through links) and kept
    (whether that is itself).  Null, empty and blank texts have no shingles
    and are linked with nothing.  An empty table gives an empty result.
    """
    docs = documents(docs)
    bands = band_count(percent)
    signed = stored(
        docs.mapInArrow(
            _signed(words_per_shingle, bands),
            "doc_id long, n_shingles long, set_id binary, bands array<long>",
        )
    )
    # Documents with equal sets are one node, named by the smallest doc_id.
    nodes = stored(
        signed.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    first = docs.toDF("a", "a_text")
    second = docs.toDF("b", "b_text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return pairs.join(second, "b").join(first, "a").select("a", "b", "a_text", "b_text").mapInArrow(
            _confirmed(words_per_shingle, percent), "a long, b long"
        )

    pairs, crowded = candidate_pairs(nodes.select("node", "size", "bands"), percent)
    groups = connected_components(confirmed(pairs))
    members = stored(
        crowded.join(groups, "node", "left").select("node", "size", F.coalesce("component", "node").alias("part"))
    )
    if not members.isEmpty():
        across = confirmed(pairs_across(members, docs, words_per_shingle, percent))
        groups = connected_components(groups.toDF("a", "b").union(across))
    labels = nodes.join(groups, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("label")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(labels, "set_id", "left")
        .withColumn("component_id", F.coalesce("label", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
