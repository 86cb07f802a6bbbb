"""First-row de-duplication by key.

Spark has no row order, so "first" is defined by explicit ordering columns.
The whole row is packed into a struct whose leading fields are the ordering
columns, and the minimum struct per key is kept.  This is an ordinary
aggregate, so Spark combines partial minima before the shuffle; a key that is
repeated many times does not pile its rows into one task.  Ties on the
ordering columns are broken by the remaining columns, so the result does not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_order(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep, per ``key``, the whole row that sorts first by ``order_by``."""
    cols = df.columns
    rest = [c for c in cols if c not in key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest])
    firsts = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    return firsts.select(
        *[F.col(k) for k in key],
        *[F.col(f"_first.{c}").alias(c) for c in list(order_by) + rest],
    ).select(*cols)
