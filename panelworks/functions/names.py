"""Name handling: spelling variants of region names and country keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.operators.joins import checked_broadcast

def canonicalize(
    df: DataFrame,
    aliases: DataFrame,
    source: str,
    target: str,
    flag: str | None = None,
) -> DataFrame:
    """Add ``target`` = canonical spelling of ``source``.

    The match is exact (case and spaces matter) against ``aliases.variant``;
    values without a match, and nulls, pass through unchanged.  ``flag``, when
    given, names a boolean column that is true where an alias matched.  The
    alias table has one row per variant, so the join never multiplies rows.
    """
    lookup = aliases.select(
        F.col("variant").alias("_alias_variant"),
        F.col("canonical").alias("_alias_canonical"),
    )
    lookup = checked_broadcast(lookup)
    joined = df.join(lookup, F.col(source) == F.col("_alias_variant"), "left")
    out = joined.withColumn(
        target, F.coalesce(F.col("_alias_canonical"), F.col(source))
    )
    if flag is not None:
        out = out.withColumn(flag, F.col("_alias_variant").isNotNull())
    return out.drop("_alias_variant", "_alias_canonical")


def country_key(col: str | Column) -> Column:
    """Country name with surrounding spaces removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
