"""Whether violence across the border in one year raises a region's own violence in the next."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import log_plus_one
from panelworks.operators.fixed_effects import TwoWayFE
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR
from panelworks.plans.geography import projected, study_codings, with_canonical_admin1
from panelworks.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_KM = 1.0  # nearer regions count as so far away


def located_units(events: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Regions with the mean place of their events and their events of each year; without any place they are left out."""
    cells = projected(events, "longitude", "latitude").groupBy("country", "admin1", "year").agg(
        F.count("*").alias("n"), F.sum("x_m").alias("x"), F.sum("y_m").alias("y"), F.count("x_m").alias("placed")
    )
    years = [F.sum(F.when(F.col("year") == y, F.col("n")).otherwise(0)) for y in range(first_year, last_year + 1)]
    return cells.groupBy("country", "admin1").agg(
        F.try_divide(F.sum("x"), F.sum("placed")).alias("x"), F.try_divide(F.sum("y"), F.sum("placed")).alias("y"),
        F.array(*years).alias("events"),
    ).where("x is not null and y is not null")


def with_exposure(units: DataFrame, first_year: int) -> DataFrame:
    """A row per region and year after the first, with last year's events abroad over their distance in km.

    Distances of all pairs of regions are a matrix that each task builds for
    its own regions, a few hundred at a time.  Places and yearly counts of all
    regions go to every task: some 30 numbers for each administrative region.
    """
    places = units.orderBy("country", "admin1").toPandas()
    others = np.stack(places["events"]).astype(float) if len(places) else np.zeros((0, 1))

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 256):
                rows = whole.iloc[at : at + 256]
                km = np.hypot(*(rows[c].to_numpy()[:, None] - places[c].to_numpy() for c in ("x", "y"))) / 1000
                abroad = rows["country"].to_numpy()[:, None] != places["country"].to_numpy()
                exposure = (abroad / np.maximum(km, LEAST_KM)) @ others[:, :-1]
                years = exposure.shape[1]
                yield pd.DataFrame({
                    "country": np.repeat(rows["country"].to_numpy(), years),
                    "admin1": np.repeat(rows["admin1"].to_numpy(), years),
                    "year": np.tile(np.arange(first_year + 1, first_year + 1 + years), len(rows)),
                    "events": np.stack(rows["events"])[:, 1:].ravel(),
                    "exposure": exposure.ravel(),
                })

    return units.mapInPandas(run, "country string, admin1 string, year int, events long, exposure double")


def spillover_effects(events: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per country, the effect of last year's events abroad on log events, with region and year effects."""
    panel = with_exposure(located_units(events, first_year, last_year), first_year)
    fits = TwoWayFE(
        panel.withColumn("log_events", log_plus_one("events")), "log_events", ["exposure"], "admin1", "year",
        by=["country"], periods=list(range(first_year + 1, last_year + 1)),
    ).fit()
    return fits.coefficients().select("country", F.col("estimate").alias("coefficient"), "std_error", "p_value", "n")


def cross_border_spillover(spark: SparkSession, folder: str) -> DataFrame:
    events = study_codings(read_table(spark, folder, "conflict_events"))
    return spillover_effects(with_canonical_admin1(events, read_table(spark, folder, "region_aliases")))
