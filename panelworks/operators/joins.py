"""Join helpers: size-checked broadcasts and null-safe key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest estimated size of a side that is shipped to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes and plan statistics), without running a job.

    None when the session does not expose the plan (a remote client).
    """
    jdf = getattr(df, "_jdf", None)
    if jdf is None:
        return None
    return int(str(jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is at most ``max_bytes``.

    The estimate comes from the optimizer's statistics (file sizes for a
    scan), so the check costs no job.  A larger side is returned unmarked and
    the planner falls back to a shuffle join.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    The key columns of ``right`` are dropped from the result.  Spark plans
    null-safe equality as an ordinary hash-partitioned equi-join.
    """
    renamed = {k: f"_r_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())
