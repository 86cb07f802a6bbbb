"""Jobs over the raw event log: cleaning, recoding, counts and validation.

The raw log holds one row per *coding* of an event: an event coded for both
sides appears two or three times, re-sent rows repeat exactly, and region
names come in spelling variants.  The clean log keeps, per event id, the
coding that arrived first (lowest ``row_order``) and adds the canonical
region name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.names import canonicalize
from panelworks.operators.dedup import first_by_order
from panelworks.operators.joins import checked_broadcast
from panelworks.operators.panel import cell_counts as count_cells
from panelworks.sources.tables import read_table
from panelworks.versions import stored_table

STUDY_COUNTRY = "Aramesh"
FIRST_YEAR = 2000
LAST_YEAR = 2025

CLEAN_COLUMNS = [
    "event_id_cnty", "row_order", "country", "admin1", "region", "year",
    "event_date", "disorder_type", "actor1", "actor2", "fatalities",
    "longitude", "latitude", "source", "notes", "ingested_at",
]


def first_codings(raw: DataFrame) -> DataFrame:
    """Per event id over all rows, the coding with the lowest ``row_order``."""
    return first_by_order(raw, ["event_id_cnty"], ["row_order"])


def clean_country_events(
    raw: DataFrame,
    aliases: DataFrame,
    country: str = STUDY_COUNTRY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean log of one country: country filter first, then first coding, then canonical region.

    Filtering before de-duplication means an event id coded in two countries
    counts in each; the filter is pushed into the Parquet scan.  ``columns``
    limits the log to the columns a job needs (``region`` is always added):
    the first coding is packed into one struct, so projecting before the
    de-duplication is what keeps the scan from reading unused columns.
    Rows sharing a ``row_order`` are identical, so the kept coding does not
    depend on the projection.
    """
    wanted = [c for c in CLEAN_COLUMNS if c != "region" and (columns is None or c in columns)]
    keep = list(dict.fromkeys(["event_id_cnty", "row_order", "country", "admin1", *wanted]))
    rows = raw.filter(F.col("country") == F.lit(country)).select(*keep)
    firsts = first_codings(rows)
    named = canonicalize(firsts, aliases, "admin1", "region")
    return named.select(*[c for c in CLEAN_COLUMNS if c == "region" or c in wanted])


def load_clean_events(
    spark: SparkSession,
    folder: str,
    country: str = STUDY_COUNTRY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean log of ``country`` read from the tables in ``folder`` (lazy)."""
    raw = read_table(spark, folder, "conflict_events")
    aliases = read_table(spark, folder, "region_aliases")
    return clean_country_events(raw, aliases, country, columns)


def dedup_events(spark: SparkSession, folder: str, country: str = STUDY_COUNTRY) -> DataFrame:
    """Clean event log of one country, written as a table and read back."""
    return stored_table(
        spark, "clean_events", folder, ["conflict_events", "region_aliases"], [country],
        lambda: load_clean_events(spark, folder, country),
    )


def canonicalize_region_names(
    spark: SparkSession, folder: str, country: str = STUDY_COUNTRY
) -> DataFrame:
    """Each reported admin1 spelling of the country, its canonical region and row count."""
    raw = read_table(spark, folder, "conflict_events")
    aliases = read_table(spark, folder, "region_aliases")
    names = (
        raw.filter(F.col("country") == F.lit(country))
        .groupBy("admin1")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    mapped = canonicalize(names, aliases, "admin1", "region", flag="mapped")
    return mapped.select("admin1", "region", F.col("n_rows").cast("bigint"), "mapped")


def cell_counts(spark: SparkSession, folder: str, country: str = STUDY_COUNTRY) -> DataFrame:
    """Clean events and fatalities per (region, year) with at least one event, all years."""
    clean = load_clean_events(spark, folder, country, ["year", "fatalities"])
    cells = count_cells(clean, ["region", "year"], ["fatalities"])
    return cells.select(
        "region", "year",
        F.col("events").cast("bigint"), F.col("fatalities").cast("bigint"),
    )


def country_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """First-coded events and fatalities per (country, year) over the whole log."""
    raw = read_table(spark, folder, "conflict_events").select(
        "event_id_cnty", "row_order", "country", "year", "fatalities"
    )
    firsts = first_codings(raw)
    cells = count_cells(firsts, ["country", "year"], ["fatalities"])
    return cells.select(
        "country", "year",
        F.col("events").cast("bigint"), F.col("fatalities").cast("bigint"),
    )


def approx_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct event ids and exact row count per (country, year).

    HyperLogLog++ with 1% relative standard deviation: a fixed-size sketch per
    group, merged across partitions, so no event id is shuffled.
    """
    raw = read_table(spark, folder, "conflict_events")
    return raw.groupBy("country", "year").agg(
        F.approx_count_distinct("event_id_cnty", rsd=0.01).cast("double").alias("approx_events"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def event_log_profile(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Per country: rows, events, repeated codings, exact copies, nulls, out-of-period rows, variant names.

    Copies are counted as rows minus distinct ``row_order`` values per event,
    since rows that share a ``row_order`` are identical; this groups on short
    keys, and rows are combined before each shuffle, so an event that was sent
    very often stays small.
    """
    raw = read_table(spark, folder, "conflict_events")
    aliases = read_table(spark, folder, "region_aliases")
    variants = checked_broadcast(
        aliases.filter(F.col("variant") != F.col("canonical")).select(
            F.col("variant").alias("_variant")
        )
    )
    flagged = raw.join(variants, F.col("admin1") == F.col("_variant"), "left").select(
        "country",
        "event_id_cnty",
        "row_order",
        F.col("admin1").isNull().cast("long").alias("_null_admin1"),
        F.col("fatalities").isNull().cast("long").alias("_null_fat"),
        (~F.col("year").between(first_year, last_year)).cast("long").alias("_out"),
        F.col("_variant").isNotNull().cast("long").alias("_variant_row"),
    )
    per_order = flagged.groupBy(
        "country", "event_id_cnty", "row_order"
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_null_admin1").alias("_null_admin1"),
        F.sum("_null_fat").alias("_null_fat"),
        F.sum("_out").alias("_out"),
        F.sum("_variant_row").alias("_variant_row"),
    )
    per_event = per_order.groupBy("country", "event_id_cnty").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_null_admin1").alias("_null_admin1"),
        F.sum("_null_fat").alias("_null_fat"),
        F.sum("_out").alias("_out"),
        F.sum("_variant_row").alias("_variant_row"),
    )
    return per_event.groupBy("country").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_events"),
        F.count_if(F.col("_rows") >= 2).cast("bigint").alias("repeated_events"),
        (F.sum("_rows") - F.sum("_orders")).cast("bigint").alias("copied_rows"),
        F.sum("_null_admin1").cast("bigint").alias("null_admin1"),
        F.sum("_null_fat").cast("bigint").alias("null_fatalities"),
        F.sum("_out").cast("bigint").alias("out_of_period"),
        F.sum("_variant_row").cast("bigint").alias("variant_admin1"),
    )


def region_panel_quality(
    spark: SparkSession,
    folder: str,
    country: str = STUDY_COUNTRY,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Audit of the panel's inputs per canonical region of the clean log.

    For each region (a null region is one group): clean events, and the
    share of them with null fatalities (counted as 0 in the panel), with a
    missing coordinate, whose reported admin1 was a variant spelling recoded
    to the region, and whose year lies outside the panel years.  One
    aggregation with partial sums, so a region holding a large share of the
    log costs no more than any other.
    """
    clean = load_clean_events(
        spark, folder, country, ["admin1", "year", "fatalities", "longitude", "latitude"]
    )

    def share(flag):
        return F.avg(flag.cast("double"))

    return clean.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        share(F.col("fatalities").isNull()).alias("null_fatalities"),
        share(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("null_coordinates"),
        share(F.col("admin1").isNotNull() & (F.col("admin1") != F.col("region"))).alias("variant_spelling"),
        share(~F.col("year").between(first_year, last_year)).alias("out_of_period"),
    )


# SQL over the input tables that states what each job returns; the tests
# compare the jobs with it in DuckDB.

CLEAN_EVENTS_SQL = """
WITH kept AS (
  SELECT * FROM conflict_events WHERE country = 'Aramesh'
  QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1
)
SELECT k.event_id_cnty, k.row_order, k.country, k.admin1,
       coalesce(a.canonical, k.admin1) AS region, k.year, k.event_date,
       k.disorder_type, k.actor1, k.actor2, k.fatalities, k.longitude,
       k.latitude, k.source, k.notes, k.ingested_at
FROM kept k LEFT JOIN region_aliases a ON k.admin1 = a.variant
"""

CANONICAL_NAMES_SQL = """
SELECT e.admin1, coalesce(a.canonical, e.admin1) AS region,
       CAST(count(*) AS BIGINT) AS n_rows, bool_or(a.variant IS NOT NULL) AS mapped
FROM conflict_events e LEFT JOIN region_aliases a ON e.admin1 = a.variant
WHERE e.country = 'Aramesh'
GROUP BY e.admin1, a.canonical
"""

CELL_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT region, year, CAST(count(*) AS BIGINT) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities
FROM clean GROUP BY region, year
"""

COUNTRY_YEAR_TOTALS_SQL = """
WITH kept AS (
  SELECT * FROM conflict_events
  QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1
)
SELECT country, year, CAST(count(*) AS BIGINT) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities
FROM kept GROUP BY country, year
"""

EVENT_LOG_PROFILE_SQL = """
WITH per_event AS (
  SELECT country, event_id_cnty, count(*) AS n FROM conflict_events GROUP BY ALL
), whole AS (
  SELECT country, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM conflict_events) GROUP BY country
), flags AS (
  SELECT e.country, count(*) AS n_rows,
         count(*) FILTER (WHERE e.admin1 IS NULL) AS null_admin1,
         count(*) FILTER (WHERE e.fatalities IS NULL) AS null_fatalities,
         count(*) FILTER (WHERE e.year NOT BETWEEN 2000 AND 2025) AS out_of_period,
         count(*) FILTER (WHERE a.variant IS NOT NULL AND a.canonical <> a.variant) AS variant_admin1
  FROM conflict_events e LEFT JOIN region_aliases a ON e.admin1 = a.variant
  GROUP BY e.country
)
SELECT f.country, CAST(f.n_rows AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM per_event p WHERE p.country = f.country) AS BIGINT) AS distinct_events,
       CAST((SELECT count(*) FROM per_event p WHERE p.country = f.country AND p.n >= 2) AS BIGINT) AS repeated_events,
       CAST(f.n_rows - w.n_distinct_rows AS BIGINT) AS copied_rows,
       CAST(f.null_admin1 AS BIGINT) AS null_admin1,
       CAST(f.null_fatalities AS BIGINT) AS null_fatalities,
       CAST(f.out_of_period AS BIGINT) AS out_of_period,
       CAST(f.variant_admin1 AS BIGINT) AS variant_admin1
FROM flags f JOIN whole w ON f.country = w.country
"""

REGION_PANEL_QUALITY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT region, CAST(count(*) AS BIGINT) AS events,
       avg(CASE WHEN fatalities IS NULL THEN 1.0 ELSE 0.0 END) AS null_fatalities,
       avg(CASE WHEN longitude IS NULL OR latitude IS NULL THEN 1.0 ELSE 0.0 END) AS null_coordinates,
       avg(CASE WHEN admin1 IS NOT NULL AND admin1 <> region THEN 1.0 ELSE 0.0 END) AS variant_spelling,
       avg(CASE WHEN year BETWEEN 2000 AND 2025 THEN 0.0 ELSE 1.0 END) AS out_of_period
FROM clean GROUP BY region
"""
