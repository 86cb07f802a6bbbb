"""Phrases whose words stand together more often than by chance.

Set-oriented mining.  Where a phrase stands in the texts is a stored relation,
sorted by text position.  From the relation of phrases of k words follows that
of k + 1 words: rows of rare phrases are left out (a semi-join with the
frequent ones), the rest is merged with itself at adjacent positions of one
piece of text, and the groups are counted.

The relation is packed: a row holds a stretch of texts of one language, its
distinct phrases once, and a place and a phrase number for every occurrence.
Counting reads only the distinct phrases.  Two bit filters of bounded size
spare most of the work on rare phrases: one holds the frequent phrases for the
semi-join; the other holds sums over hashed groups of longer phrases, taken
before any is stored.  Both may let a rare phrase pass, which costs work but
changes no result, since what is stored is counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.rows import stored
from panelworks.llm.words import mix, text_slices
from panelworks.session import new_path

BLANKS = b" \t"
ENDS = b".,;:!?\n\x0b\x0c\r"  # characters that end a piece
RELATION = "lang string, phrases array<string>, counts binary, places binary, numbers binary"
STRETCH_BYTES = 2_000_000  # of text in a row of the relation
MOST_SLOTS = 1 << 22  # of 64 bits each: 32 MB
GROUP_BITS = 28  # groups of longer phrases, as a power of two
PART_BITS = 9  # parts in which they are summed
MOST_LANGUAGES = 100_000  # whose numbers of words are sent to every task
SEED = 42  # of Spark's xxhash64
# Rows of the relation are megabytes long: small row groups, checked after each row, bound the memory of a task.
WRITING = {
    "compression": "zstd", "parquet.block.size": 8 << 20,
    **{f"parquet.{part}.size.row.check.{end}": 1 for part in ("block", "page") for end in ("min", "max")},
}


def _packed(lang: str, phrases: pa.Array, number: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """A row of the relation; places are kept as steps, which compress well."""
    columns = {
        "counts": np.bincount(number, minlength=len(phrases)).astype(np.uint32),
        "places": np.diff(place, prepend=0).astype(np.uint32),
        "numbers": number.astype(np.uint32),
    }
    lists = pa.ListArray.from_arrays(pa.array([0, len(phrases)], pa.int32()), phrases.cast(pa.string()))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), lists, *(pa.array([c.tobytes()], pa.binary()) for c in columns.values())],
        ["lang", "phrases", *columns],
    )


def read_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct words of some texts; number and place of every occurrence.  Places skip one between pieces."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    blank, end = (np.isin(np.arange(256), list(chars)) for chars in (BLANKS, ENDS))
    for part in text_slices(texts, STRETCH_BYTES):
        data = lower[part.data]
        solid = ~(blank | end)[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[part.offsets] = True
        before = np.append(False, solid[:-1])
        start = np.flatnonzero(solid & (cut[:-1] | ~before))
        if not len(start):
            continue
        # Words back to back, as Arrow keeps strings.
        length = np.add.reduceat(solid, start, dtype=np.int32)
        offsets = np.append(0, np.cumsum(length, dtype=np.int32)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[solid])).dictionary_encode()
        pieces = np.cumsum(end[data] | cut[:-1])
        place = np.arange(len(start)) + np.cumsum(np.diff(pieces[start], prepend=0) > 0)
        yield words.dictionary, words.indices.to_numpy(), place


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words, in stretches of one language."""

    def rows(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        for lang in pc.unique(table.column("lang")).to_pylist():
            texts = table.filter(pc.equal(table.column("lang"), lang)).column("text")
            for phrases, number, place in read_words(texts):
                yield _packed(lang, phrases, number, place)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= 4 * STRETCH_BYTES:
            yield from rows(held)
            held = []
    if held:
        yield from rows(held)


def phrase_codes(lang: str, phrases: pa.Array) -> np.ndarray:
    """Spark's xxhash64 of language and phrase."""
    seed = xxhash.xxh64_intdigest(lang.encode(), SEED)
    texts = phrases.cast(pa.binary())
    parts = (texts.slice(at, 50_000).to_pylist() for at in range(0, len(texts), 50_000))
    return np.fromiter((xxhash.xxh64_intdigest(p, seed) for part in parts for p in part), np.uint64, len(texts))


class PhraseFilter:
    """Bits of the frequent phrases: four for each, in one slot."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def passes(self, code: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(code), np.uint64)
        for shift in (40, 46, 52, 58):
            mask |= np.uint64(1) << ((code >> np.uint64(shift)) & np.uint64(63))
        return self.bits[(code & np.uint64(len(self.bits) - 1)).astype(np.int64)] & mask == mask


def frequent_filter(frequent: DataFrame) -> PhraseFilter:
    """Filter of the phrases of ``frequent`` (lang, phrase), of 32 MB at most."""
    slots = min(MOST_SLOTS, 1 << max(4, (frequent.count() // 2).bit_length()))
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(code, {n}) & 63 as int))" for n in (40, 46, 52, 58))
    found = (
        frequent.select(F.xxhash64("lang", "phrase").alias("code"))
        .groupBy(F.expr(f"code & {slots - 1}").alias("slot"))
        .agg(F.bit_or(F.expr(bits)).alias("bits"))
        .toArrow()
    )
    every = np.zeros(slots, np.uint64)
    every[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return PhraseFilter(every)


class Longer:
    """Phrases of one word more in a row of the relation: adjacent occurrences of frequent phrases, merged."""

    def __init__(self, batch: pa.RecordBatch, i: int, frequent: PhraseFilter):
        self.lang, self.phrases = batch.column("lang")[i].as_py(), batch.column("phrases")[i].values
        steps, number = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint32) for c in ("places", "numbers"))
        codes = phrase_codes(self.lang, self.phrases)
        kept = np.flatnonzero(frequent.passes(codes)[number])
        place, number = np.cumsum(steps, dtype=np.int64)[kept], number[kept].astype(np.uint64)
        first = np.flatnonzero(np.diff(place) == 1)
        pairs = pa.array(number[first] << np.uint64(32) | number[first + 1]).dictionary_encode()
        both = pairs.dictionary.to_numpy()
        self.place, self.number = place[first], pairs.indices.to_numpy()
        self.first, self.second = (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(2**32 - 1)).astype(np.int64)
        self.group = (mix(codes[self.first] * np.uint64(31) + codes[self.second]) >> np.uint64(64 - GROUP_BITS)).astype(np.int64)

    def packed(self, groups: np.ndarray) -> pa.RecordBatch | None:
        """Row of the relation with the phrases whose group has its bit set."""
        some = groups[self.group >> 3] >> (self.group & 7) & 1 > 0
        chosen = np.flatnonzero(some)
        if not len(chosen):
            return None
        words = pc.split_pattern(self.phrases, " ", max_splits=1, reverse=True)
        last = pc.list_element(words, len(words[0]) - 1).take(pa.array(self.second[chosen]))
        text = pc.binary_join_element_wise(self.phrases.take(pa.array(self.first[chosen])), last, " ")
        at = np.flatnonzero(some[self.number])
        return _packed(self.lang, text, (np.cumsum(some) - 1)[self.number[at]], self.place[at])


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers by rank of their bytes; small numbers then compress to little more than one byte."""
    return values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def group_filter(relation: DataFrame, frequent: PhraseFilter, least_count: int) -> np.ndarray:
    """Bits of the hashed groups of longer phrases that have ``least_count`` occurrences together; 32 MB."""
    size = 1 << GROUP_BITS - PART_BITS

    def sums(group: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        group, inverse = np.unique(group, return_inverse=True)
        n = np.minimum(np.bincount(inverse, n), least_count)
        cuts = np.searchsorted(group, np.arange(0, (1 << GROUP_BITS) + 1, size))
        rows = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays([
            pa.array([p for p, _, _ in rows], pa.int32()),
            pa.array([_planes(np.diff(group[a:b], prepend=p * size)) for p, a, b in rows], pa.binary()),
            pa.array([_planes(n[a:b]) for _, a, b in rows], pa.binary()),
        ], ["part", "steps", "n"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for i in range(batch.num_rows):
                longer = Longer(batch, i, frequent)
                held.append((longer.group, np.bincount(longer.number, minlength=len(longer.group))))
                if sum(len(group) for group, _ in held) > 4_000_000:
                    yield sums(*map(np.concatenate, zip(*held, strict=True)))
                    held = []
        if held:
            yield sums(*map(np.concatenate, zip(*held, strict=True)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, steps, n in zip(*batch.columns, strict=True):
                every = found.setdefault(part.as_py(), np.zeros(size, np.uint32))
                at = np.cumsum(_from_planes(steps))
                every[at] = np.minimum(every[at] + _from_planes(n), least_count)
        for part, every in found.items():
            bits = np.packbits(every >= least_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    parts = relation.mapInArrow(partial, "part int, steps binary, n binary").repartition(1 << PART_BITS - 2, "part")
    bits = np.zeros((1 << PART_BITS, size // 8), np.uint8)
    for part, row in zip(*parts.mapInArrow(total, "part int, bits binary").toArrow().columns, strict=True):
        bits[part.as_py()] = np.frombuffer(row.as_buffer(), np.uint8)
    return bits.ravel()


def _extended(frequent: PhraseFilter, groups: np.ndarray):
    """The relation of phrases that are one word longer, from the frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = Longer(batch, i, frequent).packed(groups)
                if row is not None:
                    yield row

    return run


def _counted(relation: DataFrame) -> DataFrame:
    """Number of occurrences of every phrase of a relation: lang, phrase, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                phrases = batch.column("phrases")[i].values
                n = np.frombuffer(batch.column("counts")[i].as_buffer(), np.uint32).astype(np.int64)
                for at in range(0, len(phrases), 50_000):
                    part = phrases.slice(at, 50_000)
                    lang = pa.repeat(batch.column("lang")[i], len(part))
                    yield pa.RecordBatch.from_arrays([lang, part, pa.array(n[at : at + 50_000])], ["lang", "phrase", "n"])

    rows = relation.select("lang", "phrases", "counts").mapInArrow(run, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int, least_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least_count`` times or more, and the words of each language.

    Returns (lang, phrase, n_words, n) and (lang, n).
    """
    spark = docs.sparkSession
    folder = new_path(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    relation, levels, total = texts.mapInArrow(_words, RELATION), [], None
    for k in range(1, longest + 1):
        relation.write.options(**WRITING).parquet(f"{folder}/{k}")
        relation = spark.read.parquet(f"{folder}/{k}")
        counts = _counted(relation)
        if k == 1:
            counts = stored(counts)
            total = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")))
        levels.append(stored(counts.where(F.col("n") >= least_count).select("lang", "phrase", F.lit(k).alias("n_words"), "n")))
        if k < longest:
            kept = frequent_filter(levels[-1])
            relation = relation.mapInArrow(_extended(kept, group_filter(relation, kept, least_count)), RELATION)
    return reduce(DataFrame.union, levels), total


def collocations(
    docs: DataFrame, longest: int = 5, least_count: int = 100, cover_percent: int = 100, most: int = 2000
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``docs`` has text and lang (null: und); other columns are ignored.  A-Z
    count as a-z.  Texts are split into pieces at ``.,;:!?`` and at line ends,
    pieces into words at spaces and tabs; null and blank texts have none.
    Phrases of 2 to ``longest`` words that occur ``least_count`` times or more
    (a) are cut in two at each place.  With l and r occurrences of the parts
    and n words of the language, a cut scores floor(1000 * a * n / (l * r));
    the phrase has the score of its lowest cut, of equals the first.  A phrase
    inside a longer frequent one that has ``cover_percent`` of its
    occurrences is left out.

    Returns the first ``most`` of each language by score, then a, then phrase
    in byte order: lang, rank, phrase, a, l, r, n, score.  Repeated rows count
    as often as they occur; an empty table gives an empty result.  A text of
    any length is read at once by its task.
    """
    frequent, total = frequent_phrases(docs, longest, least_count)
    words = F.split("phrase", " ")
    cuts = (
        frequent.where("n_words > 1")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
        .withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.col("n_words")), " "))
        .withColumnRenamed("n", "a")
        .join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    )
    cuts = stored(cuts)
    # A longer phrase that covers another covers all between them, so one more word is enough to look at.
    covered = cuts.where(f"n_words > 2 and cut = n_words - 1 and 100 * a >= {cover_percent} * l").select("lang", F.col("left").alias("phrase")).union(
        cuts.where(f"n_words > 2 and cut = 1 and 100 * a >= {cover_percent} * r").select("lang", "right")
    ).distinct()
    exact = "cast(1000 * cast(a as decimal(19)) * cast(n as decimal(19)) as decimal(38)) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    scored = (
        cuts.join(F.broadcast(total) if total.count() <= MOST_LANGUAGES else total, "lang")
        .withColumn("score", F.expr(exact))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
        .join(covered, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "best.*")
    )
    order = "score desc, a desc, phrase"
    return (
        scored.withColumn("rank", F.expr(f"row_number() over (partition by lang order by {order})").cast("long"))
        .where(F.col("rank") <= most)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
