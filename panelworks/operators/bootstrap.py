"""Cluster bootstrap: resample whole units with replacement and refit.

Draws are generated on the executors from a hash of (seed, replicate,
draw), so they do not depend on partitioning or on a sequential random
stream.  A unit drawn k times enters its replicate with frequency weight k,
which gives the same slopes as k separate copies with their own effects.
Because such a weight is constant within the unit, each unit's moment
contributions are computed once, and the moments of all replicates are a
product of two matrices: draw counts and contributions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.operators.fixed_effects import TwoWayFE
from panelworks.operators.ranking import global_row_number


def numbered_units(panel: DataFrame, unit: str) -> DataFrame:
    """Distinct units numbered from 0 in ascending order (null last), with the count ``_units``."""
    units = panel.select(unit).distinct()
    return global_row_number(
        units, [F.col(unit).asc_nulls_last()], name="unit_index", total_name="_units"
    ).select(unit, F.col("unit_index").cast("int"), "_units")


def draw_index(seed: int | str, replicate: Column, draw: Column, units: Column) -> Column:
    """Unit drawn: first eight hex digits of md5('seed:replicate:draw') as an integer, mod units."""
    text = F.concat_ws(":", F.lit(str(seed)), replicate.cast("string"), draw.cast("string"))
    value = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(value, units.cast("bigint")).cast("int")


def resample_units(
    panel: DataFrame, unit: str, replicates: int = 500, seed: int | str = 42
) -> DataFrame:
    """One row per (replicate, draw): the drawn unit's index and key.

    B x G draw rows are generated by ``spark.range`` and joined to the
    numbered units on the index.
    """
    spark = panel.sparkSession
    units = numbered_units(panel, unit)
    first = units.select("_units").first()
    g = 0 if first is None else int(first["_units"])
    if g == 0:
        schema = T.StructType(
            [T.StructField("replicate", T.IntegerType()), T.StructField("draw", T.IntegerType()),
             T.StructField("unit_index", T.IntegerType()),
             T.StructField(unit, panel.schema[unit].dataType)]
        )
        return spark.createDataFrame([], schema)
    ids = spark.range(replicates * g)
    draws = ids.select(
        (F.floor(F.col("id") / g) + 1).cast("int").alias("replicate"),
        (F.col("id") % g + 1).cast("int").alias("draw"),
    )
    draws = draws.withColumn(
        "unit_index", draw_index(seed, F.col("replicate"), F.col("draw"), F.lit(g))
    )
    return draws.join(units.drop("_units"), "unit_index").select(
        "replicate", "draw", "unit_index", unit
    )


def bootstrap_fits(
    panel: DataFrame,
    draws: DataFrame,
    y: str,
    xs: Sequence[str],
    unit: str,
    time: str,
    required: Sequence[str],
    periods: Sequence[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Slopes of every valid replicate: (by..., replicate, term, estimate) for each estimated term.

    A replicate is valid when its fit estimates every ``required`` term;
    invalid replicates give no rows and are not redrawn.  ``by`` columns of
    the panel (for example a fake break year) fit one model per group, each
    refitted on the same draws.
    """
    copies = draws.groupBy("replicate", unit).agg(F.count(F.lit(1)).alias("_copies"))
    return TwoWayFE(panel, y, xs, unit, time, by=by, periods=periods).unit_weight_slopes(
        copies, "replicate", "_copies", required
    )


def summarize_replicates(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., term): valid count, mean, 2.5% and 97.5% quantiles (linear interpolation), sign shares, p.

    ``percentile`` is exact (not approximate); p = 2 x the smaller sign
    share, not capped at 1.
    """
    q = F.percentile(F.col("estimate"), [0.025, 0.975])
    le = F.avg((F.col("estimate") <= 0).cast("double"))
    ge = F.avg((F.col("estimate") >= 0).cast("double"))
    return fits.groupBy(*by, "term").agg(
        F.count(F.lit(1)).cast("bigint").alias("valid"),
        F.avg("estimate").alias("mean"),
        q.alias("_q"),
        le.alias("share_le_0"),
        ge.alias("share_ge_0"),
    ).select(
        *by, "term", "valid", "mean",
        F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"),
        "share_le_0", "share_ge_0",
        (F.least("share_le_0", "share_ge_0") * 2.0).alias("p_two_sided"),
    )
