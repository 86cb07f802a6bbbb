"""Clean events and their counts, kept current over a raw log that arrives in batches.

The log arrives out of order, with late codings and re-sent copies.  The first
coding of an event is the one with the lowest ``row_order`` seen so far; one
that arrives later with a lower ``row_order`` replaces it and moves its count.
Counts are taken from a table of first codings that holds only the columns they
need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.names import canonicalize
from panelworks.sources.tables import CONFLICT_EVENTS
from panelworks.streaming.first_rows import FirstRows

KEY, ORDER = ["event_id_cnty"], ["row_order"]


def read_event_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """The raw log as a stream of Parquet files arriving in ``source``."""
    return (
        spark.readStream.schema(CONFLICT_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def stream_counts(stream: DataFrame, cells: Sequence[str], table: str, checkpoint: str) -> DataFrame:
    """Events and fatalities per cell of all first codings that have arrived so far."""
    needed = stream.select(*KEY, *ORDER, *cells, "fatalities")
    firsts = FirstRows(stream.sparkSession, table, needed.schema, KEY, ORDER).follow(needed, checkpoint)
    return firsts.groupBy(*cells).agg(
        F.count("*").alias("events"), F.coalesce(F.sum("fatalities"), F.lit(0)).alias("fatalities")
    )


def stream_cell_counts(
    spark: SparkSession, source: str, aliases: DataFrame, table: str, checkpoint: str, country: str = "Aramesh"
) -> DataFrame:
    """Keep region-by-year counts of one country's clean events current; return the latest counts."""
    rows = read_event_stream(spark, source).filter(F.col("country") == F.lit(country))
    return stream_counts(canonicalize(rows, aliases, "admin1", "region"), ["region", "year"], table, checkpoint)


def stream_country_year_counts(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep per (country, year) counts of first-coded events current; return the latest counts."""
    return stream_counts(read_event_stream(spark, source), ["country", "year"], table, checkpoint)


def stream_clean_events(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep the first coding of every event current, all columns; return the latest table."""
    return FirstRows(spark, table, CONFLICT_EVENTS, KEY, ORDER).follow(read_event_stream(spark, source), checkpoint)
