"""The three-country admin1-by-year panel with border distances, and its per-country fits.

Input is the de-duplicated study log with each event's distance to the
nearest outline of another study country.  Units are (country, admin1)
pairs, so the same admin1 name in two countries stays two units.  A unit's
exposure is the mean distance over all its events of every year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import interact, log_plus_one, post_indicator
from panelworks.operators.fixed_effects import TwoWayFE
from panelworks.operators.panel import balanced_grid
from panelworks.plans.geography import measured_events
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR
from panelworks.plans.region_panel import BREAK_YEAR
from panelworks.sources.tables import read_table
from panelworks.versions import stored_table

BORDER_PANEL_COLUMNS = [
    "admin1", "year", "country", "dist_border_km", "events", "fatalities", "post2015",
]


def group_cell_stats_of(events: DataFrame) -> DataFrame:
    """Per (country, admin1, year): rows, fatality sum (0 if all null), mean non-null distance."""
    return events.groupBy("country", "admin1", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
        F.avg("dist_border_km").alias("mean_dist_km"),
    )


def group_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    return group_cell_stats_of(read_table(spark, folder, "distance_events"))


def unit_exposure_of(events: DataFrame) -> DataFrame:
    """Per (country, admin1): events of all years and the mean of their non-null distances."""
    return events.groupBy("country", "admin1").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.avg("dist_border_km").alias("dist_border_km"),
    )


def unit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return unit_exposure_of(read_table(spark, folder, "distance_events"))


def assemble_border_panel(
    events: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    break_year: int = BREAK_YEAR,
) -> DataFrame:
    """Balanced (country, admin1) x year panel with counts and unit-mean border distance.

    One aggregation per (country, admin1, year) feeds both the unit's mean
    distance (summed back from cell sums and counts, so it is the mean over
    events, not over years) and the cells; events of other years still
    define and describe their unit but add to no cell.
    """
    cells = events.groupBy("country", "admin1", "year").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).alias("fatalities"),
        F.sum("dist_border_km").alias("_dsum"),
        F.count("dist_border_km").alias("_dn"),
    )
    units = cells.groupBy("country", "admin1").agg(
        F.try_divide(F.sum("_dsum"), F.sum("_dn")).alias("dist_border_km"),
        F.map_from_entries(
            F.collect_list(F.struct(F.col("year"), F.struct("events", "fatalities")))
        ).alias("_cells"),
    )
    grid = balanced_grid(units, "year", first_year, last_year)
    found = F.element_at(F.col("_cells"), F.col("year"))
    return grid.select(
        "admin1",
        F.col("year").cast("int"),
        "country",
        "dist_border_km",
        F.coalesce(found["events"], F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(found["fatalities"], F.lit(0)).cast("bigint").alias("fatalities"),
        post_indicator("year", break_year).alias("post2015"),
    )


def build_border_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the admin1 panel from the distance log, write it as a table and read it back."""
    return stored_table(
        spark, "border_panel", folder, ["distance_events"], [FIRST_YEAR, LAST_YEAR],
        lambda: assemble_border_panel(read_table(spark, folder, "distance_events")),
    )


def border_panel_from_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """The admin1 panel built from the raw log, with distances measured to the national outlines.

    The de-duplicated events with their distances are written as a table and
    the panel is built from it.
    """
    events = stored_table(
        spark, "measured_events", folder, ["conflict_events", "region_aliases", "border_vertices"], [],
        lambda: measured_events(
            read_table(spark, folder, "conflict_events"),
            read_table(spark, folder, "region_aliases"),
            read_table(spark, folder, "border_vertices"),
        ),
    )
    return stored_table(
        spark, "measured_border_panel", folder, ["conflict_events", "region_aliases", "border_vertices"],
        [FIRST_YEAR, LAST_YEAR], lambda: assemble_border_panel(events),
    )


def border_effects(panel: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per country: effect of distance x post-break on log events with unit and year effects.

    One grouped fit: the country is the group key, so every country's
    effects, errors and degrees of freedom are computed on its own rows in
    the same Spark jobs.
    """
    data = panel.withColumns(
        {
            "log_events": log_plus_one("events"),
            "dist_post": interact("dist_border_km", "post2015"),
        }
    )
    fe = TwoWayFE(
        data, "log_events", ["dist_post"], "admin1", "year", by=["country"],
        periods=list(range(first_year, last_year + 1)),
    ).fit()
    return fe.coefficients().select(
        "country", F.col("estimate").alias("coefficient"), "std_error", "p_value", "n"
    )


def border_effect_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return border_effects(build_border_panel(spark, folder))


GROUP_CELL_STATS_SQL = """
SELECT country, admin1, year, CAST(count(*) AS BIGINT) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities,
       avg(dist_border_km) AS mean_dist_km
FROM distance_events GROUP BY country, admin1, year
"""

UNIT_EXPOSURE_SQL = """
SELECT country, admin1, CAST(count(*) AS BIGINT) AS events, avg(dist_border_km) AS dist_border_km
FROM distance_events GROUP BY country, admin1
"""

BORDER_PANEL_SQL = f"""
WITH u AS ({UNIT_EXPOSURE_SQL}),
c AS (SELECT country, admin1, year, count(*) AS events, coalesce(sum(fatalities), 0) AS fatalities
      FROM distance_events WHERE year BETWEEN 2000 AND 2025 GROUP BY ALL)
SELECT u.admin1, CAST(y.range AS INTEGER) AS year, u.country, u.dist_border_km,
       CAST(coalesce(c.events, 0) AS BIGINT) AS events,
       CAST(coalesce(c.fatalities, 0) AS BIGINT) AS fatalities,
       CAST(y.range >= 2015 AS INTEGER) AS post2015
FROM u CROSS JOIN range(2000, 2026) y
LEFT JOIN c ON c.country = u.country AND c.admin1 IS NOT DISTINCT FROM u.admin1 AND c.year = y.range
"""
