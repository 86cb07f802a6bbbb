"""Records of CSV files that hold line feeds in their cells, read by many tasks each.

Spark cuts a large text file into blocks of whole lines, but a line may lie
within a quoted cell.  Whether a block begins in a cell follows from the number
of quotes before it.  So quotes are counted per block first; then every task
joins the lines of its blocks to records.  Only the records that reach across
the end of a block are put together by a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHOLE, BEGUN, CONTINUED = 0, 1, 2


class BlockReader:
    """Joins the lines of one block to records, batch by batch."""

    def __init__(self, file: int, block: int, in_cell: bool, header: bool):
        self.place, self.in_cell = (file, block), in_cell
        self.from_before = in_cell  # the next record that ends was begun in an earlier block
        self.skip = header and block == 0
        self.open: list[str] = []

    def add(self, lines: pa.Array) -> Iterator[tuple[pa.Array, int]]:
        """Yield what ends in ``lines``: records, or the end of one from an earlier block."""
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        after = (np.cumsum(quotes) + self.in_cell) % 2
        ends = np.flatnonzero(after == 0)
        if len(ends):
            first = "\n".join([*self.open, *lines.slice(0, ends[0] + 1).to_pylist()])
            if not self.skip:
                yield pa.array([first]), CONTINUED if self.from_before else WHOLE
            self.skip = self.from_before = False
            self.open = []
            single = np.diff(ends) == 1
            yield lines.take(pa.array(ends[1:][single])), WHOLE
            spans = zip(ends[:-1][~single], ends[1:][~single], strict=True)
            joined = ["\n".join(lines.slice(a + 1, b - a).to_pylist()) for a, b in spans]
            yield pa.array(joined, pa.string()), WHOLE
        self.open += lines.slice(ends[-1] + 1 if len(ends) else 0).to_pylist()
        self.in_cell = bool(after[-1])

    def end(self) -> Iterator[tuple[pa.Array, int]]:
        if self.open and not self.skip:
            yield pa.array(["\n".join(self.open)]), CONTINUED if self.from_before else BEGUN


def csv_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The records of the CSV files at ``path`` as texts, in a column ``record``.

    Quotes in cells are doubled.  With ``header`` the first record of each
    file is left out; blank records always are.  A cell that is never closed
    ends with its file.  The driver keeps one number for each block that
    begins in a cell, and no text.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.sum("quotes").over(before))
    in_cell = {(r.file, r.block) for r in blocks.where("before % 2 = 1").select("file", "block").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None

        def rows(found: Iterator[tuple[pa.Array, int]]) -> Iterator[pa.RecordBatch]:
            for texts, kind in found:
                place = [pa.array([x] * len(texts), pa.int64()) for x in (*reader.place, kind)]
                yield pa.RecordBatch.from_arrays([texts.cast(pa.string()), *place], ["record", "file", "block", "kind"])

        for batch in batches:
            file, block = (batch.column(c).to_numpy() for c in ("file", "block"))
            cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                place = int(file[a]), int(block[a])
                if reader is None or reader.place != place:
                    if reader:
                        yield from rows(reader.end())
                    reader = BlockReader(*place, place in in_cell, header)
                yield from rows(reader.add(batch.column("value").slice(a, b - a)))
        if reader:
            yield from rows(reader.end())

    found = lines.mapInArrow(run, "record string, file long, block long, kind long")
    # In a block, the end of an earlier record comes before the beginning of the next.
    at = F.struct("block", (F.col("kind") == BEGUN).alias("begun"))
    order = Window.partitionBy("file").orderBy("at")
    across = (
        found.where(f"kind <> {WHOLE}").withColumn("at", at)
        .withColumn("start", F.last(F.when(F.col("kind") == BEGUN, F.col("at")), ignorenulls=True).over(order))
        .groupBy("file", "start")
        .agg(F.sort_array(F.collect_list(F.struct("at", "record"))).alias("parts"))
        .select(F.array_join("parts.record", "\n").alias("record"))
    )
    every = found.where(f"kind = {WHOLE}").select("record").union(across)
    return every.select(F.rtrim("record", F.lit("\r")).alias("record")).where("trim(record) <> ''")
