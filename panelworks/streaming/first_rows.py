"""A table that keeps the first row of every key while rows arrive in batches.

A batch adds its own first rows as a new part of the table; readers take the
least row of each key over all parts.  As soon as two parts were made from the
same number of batches, they are merged with the next one, so a table has few
parts and a row is rewritten only each time the number of batches doubles.

Every batch ends with a record of the parts that then make up the table.
Readers see the last recorded state, a batch that runs again after its record
changes nothing, and one that stopped before it starts afresh.  Merged parts are
written over in turn, so old copies take at most about twice the table's size,
and a table in use stays readable while three more batches arrive.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelworks.operators.dedup import first_by_order
from panelworks.versions import VersionLog

TURNS = 2  # folders for the parts made from one number of batches


class FirstRows:
    """The table at ``path``: of rows with equal ``key``, the one that comes first by ``order``.

    A table belongs to the checkpoint of the stream that fills it, whose
    numbers of batches it records.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], order: Sequence[str]):
        self.path, self.schema, self.key, self.order = path, schema, list(key), list(order)
        self.log = VersionLog(spark, path)

    def _rows(self, spark: SparkSession, parts: Sequence[Sequence]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for _, folder in parts])

    def read(self) -> DataFrame:
        """The table as of the last recorded batch; empty before the first."""
        last = self.log.last()
        parts = json.loads(last[1])["parts"] if last else []
        return first_by_order(self._rows(self.log.spark, parts), self.key, self.order)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, unless it is recorded already."""
        last = self.log.last()
        if last and last[0] >= batch_id:
            return
        state = json.loads(last[1]) if last else {"batches": 0, "parts": []}
        batches, parts = state["batches"] + 1, state["parts"]
        level, merged = 0, []  # a part of level n was made from 2^n batches
        while parts and parts[-1][0] == level:
            merged.append(parts.pop())
            level += 1
        rows = batch.select(*self.schema.fieldNames())
        if merged:
            rows = rows.unionByName(self._rows(batch.sparkSession, merged))
        folder = f"{level}-{(batches >> (level + 1)) % TURNS}"
        first_by_order(rows, self.key, self.order).write.mode("overwrite").parquet(f"{self.path}/{folder}")
        self.log.complete(batch_id, json.dumps({"batches": batches, "parts": [*parts, (level, folder)]}))

    def follow(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Merge all that has arrived in ``stream`` since the last run; return the table."""
        query = (
            stream.writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.read()
