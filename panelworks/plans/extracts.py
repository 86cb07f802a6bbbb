"""Both study panels from CSV extracts, the form in which the event logs and covariates are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.plans.border_panel import assemble_border_panel
from panelworks.plans.events import clean_country_events
from panelworks.plans.region_panel import PANEL_SCHEMA, assemble_region_panel, covariates_by_name
from panelworks.sources.csv import read_csv, read_extract, write_csv
from panelworks.sources.tables import SCHEMAS


def panels_from_extracts(
    spark: SparkSession, extracts: str, sheet: DataFrame, aliases: DataFrame, output: str
) -> DataFrame:
    """Build both panels from the extracts and write them as CSV; return the region panel as written.

    ``extracts`` holds conflict_events, distance_events and region_covariates
    as CSV files or folders of these names.  The panels go to region_panel and
    border_panel below ``output``, replacing earlier ones.
    """

    def extract(name: str) -> DataFrame:
        return read_extract(spark, f"{extracts}/{name}", SCHEMAS[name])

    clean = clean_country_events(extract("conflict_events"), aliases, columns=["year", "fatalities"])
    covariates = covariates_by_name(extract("region_covariates"), sheet, aliases)
    write_csv(assemble_region_panel(clean, covariates), f"{output}/region_panel")
    write_csv(assemble_border_panel(extract("distance_events")), f"{output}/border_panel")
    return read_csv(spark, f"{output}/region_panel", PANEL_SCHEMA, multi_line=True)
