"""Declared schemas of the study's input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps the column
types stable across files and scales and lets Parquet push filters and column
pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelworks.session import input_path

CONFLICT_EVENTS = T.StructType(
    [
        T.StructField("event_id_cnty", T.StringType()),
        T.StructField("row_order", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("event_date", T.TimestampType()),
        T.StructField("disorder_type", T.StringType()),
        T.StructField("actor1", T.StringType()),
        T.StructField("actor2", T.StringType()),
        T.StructField("fatalities", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DISTANCE_EVENTS = T.StructType(
    [
        T.StructField("event_id_cnty", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("disorder_type", T.StringType()),
        T.StructField("fatalities", T.LongType()),
        T.StructField("dist_border_km", T.DoubleType()),
    ]
)

REGION_COVARIATES = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("name_1", T.StringType()),
        T.StructField("light_coun", T.IntegerType()),
        T.StructField("light_sum", T.DoubleType()),
        T.StructField("light_mean", T.DoubleType()),
        T.StructField("cropl_coun", T.IntegerType()),
        T.StructField("cropl_sum", T.DoubleType()),
        T.StructField("cropl_mean", T.DoubleType()),
        T.StructField("taux_chomage", T.DoubleType()),
        T.StructField("nbr_site", T.IntegerType()),
        T.StructField("taux_site", T.DoubleType()),
    ]
)

REGION_ALIASES = T.StructType(
    [
        T.StructField("variant", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

BORDER_VERTICES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("ring_id", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "conflict_events": CONFLICT_EVENTS,
    "distance_events": DISTANCE_EVENTS,
    "region_covariates": REGION_COVARIATES,
    "region_aliases": REGION_ALIASES,
    "border_vertices": BORDER_VERTICES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when one exists.

    The positional sheet has no fixed schema (its width is checked by the
    sheet reader), so it is read as stored.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(input_path(folder, name))
