"""Balanced panel of grid cells of the study countries, so that places without events count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import post_indicator
from panelworks.operators.panel import balanced_grid, cell_counts
from panelworks.operators.spatial import containing_outlines, nearest_outline, ring_segments
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR
from panelworks.plans.geography import outline_vertices, projected, study_codings
from panelworks.plans.region_panel import BREAK_YEAR
from panelworks.sources.tables import read_table
from panelworks.versions import stored_table

CELL_DEGREES = 0.5


def cell_of(degrees: str) -> Column:
    """Number of the cell that holds a coordinate; one on an edge lies east or north of it."""
    return F.floor(F.col(degrees) / CELL_DEGREES)


def country_cells(vertices: DataFrame) -> DataFrame:
    """Cells whose centre lies in a study country (the first by name): numbers, centre, country, km to the next one."""
    outlines = outline_vertices(vertices)
    segments = ring_segments(
        projected(outlines, "longitude", "latitude"), "country_key", "ring_id", "seq", "x_m", "y_m", close=True
    )
    spans = outlines.groupBy("country_key").agg(*[
        F.sequence(F.min(cell_of(c)), F.max(cell_of(c))).alias(name) for name, c in (("i", "longitude"), ("j", "latitude"))
    ])
    cells = spans.select(F.explode("i").alias("i"), "j").select("i", F.explode("j").alias("j")).distinct().select(
        "i", "j", F.concat_ws(" ", "i", "j").alias("cell"),
        ((F.col("i") + 0.5) * CELL_DEGREES).alias("cell_lon"), ((F.col("j") + 0.5) * CELL_DEGREES).alias("cell_lat"),
    )
    centres = projected(cells, "cell_lon", "cell_lat")
    owner = containing_outlines(centres, "cell", "x_m", "y_m", segments).groupBy("cell").agg(F.min("group").alias("country"))
    measured = nearest_outline(centres.join(owner, "cell"), "country", "x_m", "y_m", segments, out="_m", key="cell")
    return measured.select("i", "j", "cell_lon", "cell_lat", "country", (F.col("_m") / 1000).alias("dist_border_km"))


def assemble_grid_panel(
    events: DataFrame, vertices: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, break_year: int = BREAK_YEAR
) -> DataFrame:
    """One row per cell and year, with the events whose point lies in the cell, whatever their coded country."""
    placed = events.where(F.col("year").between(first_year, last_year) & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    counts = cell_counts(
        placed.select(cell_of("longitude").alias("i"), cell_of("latitude").alias("j"), "year", "fatalities"),
        ["i", "j", "year"], ["fatalities"],
    )
    grid = balanced_grid(country_cells(vertices), "year", first_year, last_year)
    return grid.join(counts, ["i", "j", "year"], "left").select(
        "cell_lon", "cell_lat", F.col("year").cast("int").alias("year"), "country", "dist_border_km",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("events", "fatalities")],
        post_indicator("year", break_year).alias("post2015"),
    )


def grid_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel of half-degree cells, write it as a table and read it back."""
    return stored_table(
        spark, "grid_panel", folder, ["conflict_events", "border_vertices"], [FIRST_YEAR, LAST_YEAR],
        lambda: assemble_grid_panel(
            study_codings(read_table(spark, folder, "conflict_events")), read_table(spark, folder, "border_vertices")
        ),
    )
