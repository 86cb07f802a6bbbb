"""Event locations: map projection, study outlines and distance to the other countries' borders.

Distances are planar, in UTM zone 30N metres, measured to the whole outline
of every other study country, so a point that lies inside a foreign outline
still gets its distance to that outline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.names import canonicalize
from panelworks.functions.geo import utm_columns
from panelworks.functions.names import country_key
from panelworks.operators.spatial import containing_outlines, nearest_outline, ring_segments
from panelworks.plans.events import first_codings
from panelworks.sources.tables import read_table

# The three study countries, as normalised (trimmed, upper-case) names.
STUDY_COUNTRIES = ["ARAMESH", "BELLORIA", "CORVANDA"]
UTM_ZONE = 30


def projected(df: DataFrame, lon: str, lat: str, zone: int = UTM_ZONE) -> DataFrame:
    """Add ``x_m`` and ``y_m``: UTM easting and northing of the longitude/latitude columns."""
    x, y = utm_columns(lon, lat, zone)
    return df.withColumns({"x_m": x, "y_m": y})


def project_points(spark: SparkSession, folder: str) -> DataFrame:
    """UTM 30N coordinates of each event's first coding, any country."""
    raw = read_table(spark, folder, "conflict_events").select(
        "event_id_cnty", "row_order", "longitude", "latitude"
    )
    return projected(first_codings(raw), "longitude", "latitude").select("event_id_cnty", "x_m", "y_m")


def outline_vertices(vertices: DataFrame, countries: Sequence[str] = STUDY_COUNTRIES) -> DataFrame:
    """Vertices of the given countries, matched on the trimmed upper-case name (``country_key``)."""
    keyed = vertices.withColumn("country_key", country_key("country"))
    return keyed.filter(F.col("country_key").isin(list(countries))).select(
        "country_key", "ring_id", "seq", "longitude", "latitude"
    )


def study_outline_filter(spark: SparkSession, folder: str) -> DataFrame:
    return outline_vertices(read_table(spark, folder, "border_vertices"))


def event_border_distance(
    events: DataFrame, vertices: DataFrame, countries: Sequence[str] = STUDY_COUNTRIES
) -> DataFrame:
    """Each study event's distance in km to the nearest outline of another study country.

    ``events`` is the raw log: its first coding per event id is kept when its
    country is a study country.
    """
    firsts = first_codings(
        events.select("event_id_cnty", "row_order", "country", "longitude", "latitude")
    )
    study = firsts.withColumn("_key", country_key("country")).filter(
        F.col("_key").isin(list(countries))
    )
    points = projected(study, "longitude", "latitude").select(
        "event_id_cnty", "country", "_key", "x_m", "y_m"
    )
    outlines = projected(outline_vertices(vertices, countries), "longitude", "latitude")
    segments = ring_segments(outlines, "country_key", "ring_id", "seq", "x_m", "y_m")
    measured = nearest_outline(
        points, "_key", "x_m", "y_m", segments, out="_dist_m", key="event_id_cnty"
    )
    return measured.select(
        "event_id_cnty", "country", (F.col("_dist_m") / 1000.0).alias("dist_border_km")
    )


def study_codings(events: DataFrame, countries: Sequence[str] = STUDY_COUNTRIES) -> DataFrame:
    """First codings among the rows of the study countries, with trimmed upper-case names of the countries."""
    keyed = events.select(
        "event_id_cnty", "row_order", country_key("country").alias("country"), "admin1", "year", "fatalities",
        "longitude", "latitude",
    )
    return first_codings(keyed.filter(F.col("country").isin(list(countries))))


def with_canonical_admin1(events: DataFrame, aliases: DataFrame) -> DataFrame:
    return canonicalize(events, aliases, "admin1", "region").drop("admin1").withColumnRenamed("region", "admin1")


def measured_events(
    events: DataFrame, aliases: DataFrame, vertices: DataFrame, countries: Sequence[str] = STUDY_COUNTRIES
) -> DataFrame:
    """First codings among the rows of the study countries, with canonical admin1 and border distance.

    ``country`` is the trimmed upper-case name; ``dist_border_km`` is null
    where a coordinate is missing.
    """
    named = with_canonical_admin1(study_codings(events, countries), aliases)
    outlines = projected(outline_vertices(vertices, countries), "longitude", "latitude")
    measured = nearest_outline(
        projected(named, "longitude", "latitude"), "country", "x_m", "y_m",
        ring_segments(outlines, "country_key", "ring_id", "seq", "x_m", "y_m"), out="_dist_m", key="event_id_cnty",
    )
    return measured.select(
        "event_id_cnty", "country", "admin1", "year", "fatalities", (F.col("_dist_m") / 1000.0).alias("dist_border_km")
    )


def border_distance(spark: SparkSession, folder: str) -> DataFrame:
    return event_border_distance(
        read_table(spark, folder, "conflict_events"), read_table(spark, folder, "border_vertices")
    )


def events_outside_country(events: DataFrame, vertices: DataFrame) -> DataFrame:
    """Events whose point lies outside the country of their first coding.

    ``located_in`` names the countries that the point is in (ascending, null
    if none) and ``km_outside`` is the distance to the coded country's
    outline.  Events without coordinates, or of a country without an outline,
    can't be judged and are left out.
    """
    outlines = projected(vertices.withColumn("country", country_key("country")), "longitude", "latitude")
    segments = ring_segments(outlines, "country", "ring_id", "seq", "x_m", "y_m", close=True)
    firsts = first_codings(
        events.select("event_id_cnty", "row_order", country_key("country").alias("country"), "longitude", "latitude")
    ).where("longitude is not null and latitude is not null")
    points = projected(firsts, "longitude", "latitude").join(outlines.select("country").distinct(), "country", "left_semi")
    located = (
        containing_outlines(points, "event_id_cnty", "x_m", "y_m", segments)
        .groupBy("event_id_cnty")
        .agg(F.sort_array(F.collect_set("group")).alias("_found"))
    )
    outside = points.join(located, "event_id_cnty", "left").where(
        F.col("_found").isNull() | ~F.array_contains("_found", F.col("country"))
    )
    measured = nearest_outline(
        outside.select("event_id_cnty", "country", F.array_join("_found", ", ").alias("located_in"), "x_m", "y_m"),
        "country", "x_m", "y_m", segments, out="_dist_m", key="event_id_cnty", to_own=True,
    )
    return measured.select("event_id_cnty", "country", "located_in", (F.col("_dist_m") / 1000.0).alias("km_outside"))


def misplaced_events(spark: SparkSession, folder: str) -> DataFrame:
    return events_outside_country(
        read_table(spark, folder, "conflict_events"), read_table(spark, folder, "border_vertices")
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of border distance per country, and the exact count.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    1/accuracy), merged across partitions.
    """
    events = read_table(spark, folder, "distance_events").filter(F.col("dist_border_km").isNotNull())
    q = F.percentile_approx("dist_border_km", [0.5, 0.9], 10000)
    return events.groupBy("country").agg(
        q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("n")
    ).select(
        "country",
        F.col("_q")[0].alias("p50_km"),
        F.col("_q")[1].alias("p90_km"),
        "n",
    )


STUDY_OUTLINE_SQL = """
SELECT upper(trim(country)) AS country_key, ring_id, seq, longitude, latitude
FROM border_vertices
WHERE upper(trim(country)) IN ('ARAMESH', 'BELLORIA', 'CORVANDA')
"""
