"""Forecasts of every region's events one year ahead, from the panel's earlier years.

In logs, the forecast is last year's mean of all regions plus the region's
exponentially smoothed distance from that mean.  How fast old years fade is
chosen anew for every target year: the rate that would have given the best
forecasts for all regions in the years before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import log_plus_one
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR
from panelworks.plans.region_panel import build_region_panel

RATES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1.0]  # share of the latest year in the level
FIRST_TARGET = 2016
WARM_UP = 3  # years before the first forecast that is judged


def forecasts(
    panel: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, first_target: int = FIRST_TARGET
) -> DataFrame:
    """Events expected in each target year up to the one after ``last_year``, by region.

    ``panel`` has one row per region and year.  A forecast uses only rows of
    earlier years, for the level and for the choice of the rate.
    """
    means = panel.groupBy("year").agg(F.round(F.avg(log_plus_one("events")), 9).alias("mean"))
    series = (
        panel.join(F.broadcast(means), "year").groupBy("region")
        .agg(F.sort_array(F.collect_list(F.struct("year", "events", "mean"))).alias("rows"))
        .select("region", "rows.events", "rows.mean")
    )
    apart = F.zip_with("events", "mean", lambda n, mean: log_plus_one(n) - mean)
    tried = series.select("*", apart.alias("apart"), F.explode(F.array(*map(F.lit, RATES))).alias("rate"))
    targets = F.explode(F.sequence(F.lit(first_year + WARM_UP), F.lit(last_year + 1)))
    levels = tried.select("*", targets.alias("year")).select(
        "region", "rate", "year",
        F.get("events", F.col("year") - first_year).alias("events"),
        F.get("events", F.col("year") - first_year - 1).alias("naive"),
        log_plus_one(F.get("events", F.col("year") - first_year)).alias("log_events"),
        F.expr(f"""
            mean[year - {first_year} - 1]
            + aggregate(slice(apart, 2, year - {first_year} - 1), apart[0], (level, x) -> level + rate * (x - level))
        """).alias("level"),
    )
    errors = levels.groupBy("rate", "year").agg(F.sum(F.abs(F.col("level") - F.col("log_events"))).alias("error"))
    earlier = Window.partitionBy("rate").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # Rounded, so that the order in which regions are added never decides between equal rates.
    judged = errors.select("rate", "year", F.round(F.coalesce(F.sum("error").over(earlier), F.lit(0.0)), 6).alias("error"))
    best = judged.groupBy("year").agg(F.min(F.struct("error", "rate")).alias("best")).select("year", "best.rate")
    return levels.where(F.col("year") >= first_target).join(F.broadcast(best), ["year", "rate"]).select(
        "region", F.col("year").cast("int").alias("year"), "events", "naive", F.greatest(F.expm1("level"), F.lit(0.0)).alias("forecast")
    )


def forecast_region_events(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts(build_region_panel(spark, folder).select("region", "year", "events"))
