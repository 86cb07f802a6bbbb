"""Panel building blocks: cell aggregates, balanced grids, index checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def cell_counts(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    count_name: str = "events",
) -> DataFrame:
    """Row count and null-skipping sums per key; a sum of only nulls is 0.

    Null keys form their own group.  Spark aggregates partially before the
    shuffle, so a hot key costs one partial row per input partition.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]
    return df.groupBy(*keys).agg(*aggs)


def balanced_grid(
    units: DataFrame, time: str, first_period: int, last_period: int
) -> DataFrame:
    """Every row of ``units`` repeated for each period from first to last.

    The periods are generated per unit row, so no cross join is planned.
    """
    return units.withColumn(
        time, F.explode(F.sequence(F.lit(first_period), F.lit(last_period)))
    )


def describe_panel(df: DataFrame, unit: str, time: str) -> DataFrame:
    """One row: rows, units (null counted once), periods, repeated keys, year range, balance."""
    per_key = df.groupBy(unit, time).agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct(F.struct(F.col(unit))).alias("units"),
        F.count_distinct(F.col(time)).alias("periods"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.min(time).alias("min_year"),
        F.max(time).alias("max_year"),
        F.count(F.lit(1)).alias("_keys"),
    )
    return keys.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("units").cast("bigint").alias("units"),
        F.col("periods").cast("bigint").alias("periods"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        F.col("min_year").cast("int").alias("min_year"),
        F.col("max_year").cast("int").alias("max_year"),
        (
            (F.coalesce(F.col("n_rows"), F.lit(0)) == F.col("units") * F.col("periods"))
            & (F.col("repeated_keys") == 0)
        ).alias("balanced"),
    )
