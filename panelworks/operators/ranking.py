"""Distributed global ranking and near-equal buckets.

An unpartitioned window (``Window.orderBy`` without ``partitionBy``) sorts
every row in a single task.  ``global_row_number`` instead range-partitions
the rows on the ordering, numbers them inside each partition and adds the
row counts of the earlier partitions, so the work stays spread over the
cluster.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.session import scratch_root


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = 0-based position of each row in the total ``order``.

    ``order`` should make rows unique (add key columns as tie-breakers);
    ties otherwise get distinct but arbitrary positions.  ``total_name``,
    when given, adds the total row count as a column.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(max(1, partitions), *order).withColumn(
        "_range_part", F.spark_partition_id()
    )
    # Written once to the shared checkpoint folder, so the counts and the
    # numbering read the very same partitions, even after a lost executor,
    # and nothing stays cached in the session afterwards.
    scratch_root(spark)
    ranged = ranged.checkpoint()
    counts = sorted(
        (r["_range_part"], r["n"])
        for r in ranged.groupBy("_range_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0] + list(accumulate(n for _, n in counts))[:-1]
    offsets = spark.createDataFrame(
        [(p, int(s)) for (p, _), s in zip(counts, starts)],
        T.StructType(
            [
                T.StructField("_range_part", T.IntegerType()),
                T.StructField("_range_offset", T.LongType()),
            ]
        ),
    )
    within = Window.partitionBy("_range_part").orderBy(*order)
    if total_name is not None:
        ranged = ranged.withColumn(total_name, F.lit(sum(n for _, n in counts)).cast("long"))
    return (
        ranged.join(F.broadcast(offsets), "_range_part")
        .withColumn(
            name, F.row_number().over(within) - 1 + F.col("_range_offset")
        )
        .drop("_range_part", "_range_offset")
    )


def near_equal_bucket(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position among ``total`` ranked items.

    Buckets are consecutive and near-equal; the first ``total mod buckets``
    buckets hold one item more (the SQL ``ntile`` rule).
    """
    q = F.floor(total / buckets)
    r = total % buckets
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(F.try_divide(position, q + 1)) + 1)
        .otherwise(r + F.floor(F.try_divide(position - big, q)) + 1)
        .cast("int")
    )
