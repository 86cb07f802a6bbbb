"""The study country's balanced region-by-year panel and the tables read from it.

The panel has one row per region and year of the study period: clean event
and fatality counts (zero where nothing happened), the post-break indicator,
and the region's static covariates from the covariate table and the mining
sheet.  Regions come from the clean events of any year, so a region whose
events all fall outside the period still appears, with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.functions.names import canonicalize
from panelworks.functions.numbers import (
    interact,
    log_plus_one,
    parse_plain_decimal,
    percent_label,
    post_indicator,
    round_half_even,
    share_label,
)
from panelworks.operators.dedup import first_by_order
from panelworks.operators.panel import balanced_grid, cell_counts, describe_panel
from panelworks.operators.ranking import global_row_number, near_equal_bucket
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR, STUDY_COUNTRY, load_clean_events
from panelworks.session import table_path
from panelworks.sources.csv import read_csv, write_csv
from panelworks.sources.sheet import cell_name, positional_rows
from panelworks.sources.tables import read_table
from panelworks.versions import stored_table

BREAK_YEAR = 2015
SHEET_VALUE_COLUMNS = 17
SHEET_HEADER_ROWS = 2
# Sheet positions (1-based) of the six numeric columns and their names.
SHEET_NUMBERS = {
    12: "gold_avg_pre2015",
    13: "gold_avg_post2015",
    14: "density_hab_km2",
    15: "hdi_2017",
    16: "terror_pre2015",
    17: "terror_post2015",
}
STATIC_COLUMNS = ["light_mean", "cropl_mean", "taux_chomage", "nbr_site", "taux_site"]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("events", T.LongType()),
        T.StructField("fatalities", T.LongType()),
        T.StructField("post2015", T.IntegerType()),
        T.StructField("light_mean", T.DoubleType()),
        T.StructField("cropl_mean", T.DoubleType()),
        T.StructField("taux_chomage", T.DoubleType()),
        T.StructField("nbr_site", T.IntegerType()),
        T.StructField("taux_site", T.DoubleType()),
        *[T.StructField(n, T.DoubleType()) for n in SHEET_NUMBERS.values()],
        T.StructField("gold_sites", T.DoubleType()),
    ]
)

# Model columns: outcome logs and covariates times the post-break indicator.
INTERACTIONS = {
    "cropl_mean_post": "cropl_mean",
    "nbr_site_post": "nbr_site",
    "hdi_2017_post": "hdi_2017",
    "density_post": "density_hab_km2",
    "unemp_post": "taux_chomage",
    "light_post": "light_mean",
}

TERCILE_LABELS = ["Low", "Medium", "High"]


def period_label(year_col: str, break_year: int = BREAK_YEAR):
    return F.when(F.col(year_col) < break_year, F.lit(f"Before {break_year}")).otherwise(
        F.lit(f"{break_year} onward")
    )


# -- inputs -------------------------------------------------------------------


def region_covariate_rows(covariates: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per covariate row: region id, canonical region name, static covariates."""
    named = canonicalize(covariates, aliases, "name_1", "region")
    return named.select(
        "region_id", "region",
        *[F.col(c) for c in STATIC_COLUMNS],
    )


def ingest_region_covariates(spark: SparkSession, folder: str) -> DataFrame:
    return region_covariate_rows(
        read_table(spark, folder, "region_covariates"),
        read_table(spark, folder, "region_aliases"),
    )


def mining_sheet_rows(sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed rows of the positional mining sheet after its two header rows.

    Region names are recoded; the six numeric cells are trimmed and parsed as
    plain decimals (anything else becomes null); the yearly mine counts are
    dropped.
    """
    rows = positional_rows(sheet, SHEET_VALUE_COLUMNS, SHEET_HEADER_ROWS)
    named = canonicalize(rows, aliases, cell_name(1), "region")
    return named.select(
        F.col("row_no").cast("int").alias("row_no"),
        "region",
        *[parse_plain_decimal(cell_name(p)).alias(n) for p, n in SHEET_NUMBERS.items()],
    )


def ingest_mining_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return mining_sheet_rows(
        read_table(spark, folder, "mining_sheet"),
        read_table(spark, folder, "region_aliases"),
    )


def covariates_by_name(covariates: DataFrame, sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per canonical region with every static covariate.

    Where a name repeats, the lowest ``region_id`` (covariate table) or
    ``row_no`` (sheet) wins.
    """
    statics = region_covariate_rows(covariates, aliases).filter(F.col("region").isNotNull())
    typed = mining_sheet_rows(sheet, aliases).filter(F.col("region").isNotNull())
    return (
        first_by_order(statics, ["region"], ["region_id"]).drop("region_id")
        .join(first_by_order(typed, ["region"], ["row_no"]).drop("row_no"), "region", "full")
    )


def region_covariates_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return covariates_by_name(
        *[read_table(spark, folder, name) for name in ("region_covariates", "mining_sheet", "region_aliases")]
    )


# -- the panel ----------------------------------------------------------------


def assemble_region_panel(
    clean: DataFrame,
    covariates: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    break_year: int = BREAK_YEAR,
) -> DataFrame:
    """Balanced panel from a clean event log and per-region covariates (lazy).

    The clean log is aggregated once per (region, year) over all years; each
    region's cells (one per year with events, so bounded by the number of
    years) are then gathered into a map and expanded to the period grid.
    Regions with events only outside the period keep their zero rows, and a
    null region stays one unit.
    """
    cells = cell_counts(clean, ["region", "year"], ["fatalities"])
    per_region = cells.groupBy("region").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(F.col("year"), F.struct(F.col("events"), F.col("fatalities")))
            )
        ).alias("_cells")
    )
    grid = balanced_grid(per_region, "year", first_year, last_year)
    found = F.element_at(F.col("_cells"), F.col("year"))
    panel = grid.select(
        "region",
        "year",
        F.coalesce(found["events"], F.lit(0)).alias("events"),
        F.coalesce(found["fatalities"], F.lit(0)).alias("fatalities"),
        post_indicator("year", break_year).alias("post2015"),
    )
    panel = panel.join(covariates, "region", "left")
    panel = panel.withColumn(
        "gold_sites",
        F.when(F.col("post2015") == 1, F.col("gold_avg_post2015")).otherwise(
            F.col("gold_avg_pre2015")
        ),
    )
    return panel.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA.fields]
    )


def build_region_panel(
    spark: SparkSession,
    folder: str,
    country: str = STUDY_COUNTRY,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    break_year: int = BREAK_YEAR,
) -> DataFrame:
    """Build the region panel from the raw inputs, write it as a table and read it back."""
    return stored_table(
        spark, "region_panel", folder,
        ["conflict_events", "region_aliases", "region_covariates", "mining_sheet"],
        [country, first_year, last_year, break_year],
        lambda: assemble_region_panel(
            load_clean_events(spark, folder, country, ["year", "fatalities"]),
            region_covariates_by_name(spark, folder),
            first_year, last_year, break_year,
        ),
    )


# -- tables read from the panel ------------------------------------------------


def with_model_columns(panel: DataFrame) -> DataFrame:
    """Add log outcomes and every covariate times the post-break indicator."""
    out = panel.withColumn("log_events", log_plus_one("events")).withColumn(
        "log_fatalities", log_plus_one("fatalities")
    )
    for name, base in INTERACTIONS.items():
        out = out.withColumn(name, interact(base, "post2015"))
    return out


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    return with_model_columns(build_region_panel(spark, folder)).select(
        "region", "year", "log_events", "log_fatalities", *INTERACTIONS.keys()
    )


def panel_describe(spark: SparkSession, folder: str) -> DataFrame:
    return describe_panel(build_region_panel(spark, folder), "region", "year")


def collapse_regions(panel: DataFrame) -> DataFrame:
    """One row per region: total events and the covariates of its earliest year."""
    return panel.groupBy("region").agg(
        F.sum("events").cast("bigint").alias("total_events"),
        *[
            F.min_by(c, "year").alias(c)
            for c in ["light_mean", "cropl_mean", "taux_chomage", "nbr_site"]
        ],
    )


def cross_section(spark: SparkSession, folder: str) -> DataFrame:
    return collapse_regions(build_region_panel(spark, folder))


def yearly_totals(panel: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Events and fatalities per year of the period, zeros for empty years."""
    spark = panel.sparkSession
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    sums = panel.groupBy("year").agg(
        F.sum("events").alias("events"), F.sum("fatalities").alias("fatalities")
    )
    return years.join(sums, "year", "left").select(
        "year",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
    )


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_totals(build_region_panel(spark, folder), FIRST_YEAR, LAST_YEAR)


def split_at_break(panel: DataFrame, break_year: int = BREAK_YEAR) -> DataFrame:
    """Two rows, events from the break onward and before it, with percent and label."""
    after = f"{break_year} onward"
    before = f"Before {break_year}"
    sums = panel.agg(
        F.coalesce(F.sum(F.when(F.col("year") >= break_year, F.col("events"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("year") < break_year, F.col("events"))), F.lit(0)).alias("b"),
    )
    rows = sums.select(
        F.explode(
            F.array(
                F.struct(F.lit(after).alias("group"), F.col("a").alias("value")),
                F.struct(F.lit(before).alias("group"), F.col("b").alias("value")),
            )
        ).alias("r"),
        (F.col("a") + F.col("b")).alias("total"),
    )
    pct = round_half_even(F.try_divide(F.col("r.value") * 100.0, F.col("total")), 1)
    return rows.select(
        F.col("r.group").alias("group"),
        F.col("r.value").cast("bigint").alias("value"),
        F.when(F.col("total") > 0, pct).alias("pct"),
    ).withColumn("label", share_label("group", "pct"))


def pre_post_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_at_break(build_region_panel(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean events of the period in each disorder type."""
    clean = load_clean_events(spark, folder, columns=["year", "disorder_type"]).filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    counts = clean.groupBy("disorder_type").agg(F.count(F.lit(1)).alias("events"))
    # One row per category, so the total over this window is a small reduction.
    total = F.sum("events").over(Window.partitionBy())
    pct = round_half_even(F.col("events") * 100.0 / total, 1)
    return counts.select(
        "disorder_type", F.col("events").cast("bigint"), pct.alias("pct")
    ).withColumn("label", percent_label("pct"))


def tercile_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with ``gold_tercile`` 1-3 by rank of (nbr_site, region, year); null exposure gets null."""
    ranked = global_row_number(
        panel.filter(F.col("nbr_site").isNotNull()),
        [F.col("nbr_site"), F.col("region"), F.col("year")],
        name="_pos",
        total_name="_total",
    ).withColumn("gold_tercile", near_equal_bucket(F.col("_pos"), F.col("_total"), 3))
    nulls = panel.filter(F.col("nbr_site").isNull()).withColumn(
        "gold_tercile", F.lit(None).cast("int")
    )
    return ranked.drop("_pos", "_total").unionByName(nulls)


def exposure_terciles(spark: SparkSession, folder: str) -> DataFrame:
    panel = build_region_panel(spark, folder).select("region", "year", "nbr_site")
    return tercile_rows(panel).select("region", "year", "nbr_site", "gold_tercile")


def tercile_means(rows: DataFrame, break_year: int = BREAK_YEAR) -> DataFrame:
    """Mean events per (tercile label, period) over rows that have a tercile."""
    labels = F.array(*[F.lit(x) for x in TERCILE_LABELS])
    return (
        rows.filter(F.col("gold_tercile").isNotNull())
        .withColumn("_label", F.element_at(labels, F.col("gold_tercile")))
        .withColumn("period", period_label("year", break_year))
        .groupBy("_label", "period")
        .agg(F.avg("events").alias("mean_events"))
        .select(F.col("_label").alias("gold_tercile"), "period", "mean_events")
    )


def dose_response(spark: SparkSession, folder: str) -> DataFrame:
    panel = build_region_panel(spark, folder).select("region", "year", "nbr_site", "events")
    return tercile_means(tercile_rows(panel))


def unit_tercile_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with terciles formed over regions (ranked by nbr_site, region)."""
    regions = panel.filter(F.col("nbr_site").isNotNull()).select("region", "nbr_site").distinct()
    ranked = global_row_number(
        regions, [F.col("nbr_site"), F.col("region")], name="_pos", total_name="_total"
    ).select(
        F.col("region").alias("_region"),
        near_equal_bucket(F.col("_pos"), F.col("_total"), 3).alias("gold_tercile"),
    )
    return panel.join(ranked, F.col("region").eqNullSafe(F.col("_region")), "left").drop("_region")


def dose_response_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    panel = build_region_panel(spark, folder).select("region", "year", "nbr_site", "events")
    return tercile_means(unit_tercile_rows(panel))


def export_panel_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the region panel as CSV (header, NA for null), replacing earlier output at the path; return the read-back.

    Without a ``path`` it has a lasting one for each data folder, below the shared checkpoint folder.
    """
    panel = build_region_panel(spark, folder)
    if path is None:
        path = table_path(spark, "region_panel_csv", folder)
    write_csv(panel, path)
    return read_csv(spark, path, PANEL_SCHEMA, multi_line=True)


# -- SQL stating each result (DuckDB), used by the tests ----------------------

_DECIMAL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _sheet_number(pos: int) -> str:
    c = f"trim(s.{cell_name(pos)})"
    return f"CASE WHEN regexp_matches({c}, {_DECIMAL}) THEN CAST({c} AS DOUBLE) END"


MINING_SHEET_SQL = f"""
SELECT CAST(s.row_no AS INTEGER) AS row_no, coalesce(a.canonical, s.c01) AS region,
       {_sheet_number(12)} AS gold_avg_pre2015, {_sheet_number(13)} AS gold_avg_post2015,
       {_sheet_number(14)} AS density_hab_km2, {_sheet_number(15)} AS hdi_2017,
       {_sheet_number(16)} AS terror_pre2015, {_sheet_number(17)} AS terror_post2015
FROM mining_sheet s LEFT JOIN region_aliases a ON s.c01 = a.variant
WHERE s.row_no >= 3
"""

REGION_COVARIATES_SQL = """
SELECT c.region_id, coalesce(a.canonical, c.name_1) AS region, c.light_mean,
       c.cropl_mean, c.taux_chomage, c.nbr_site, c.taux_site
FROM region_covariates c LEFT JOIN region_aliases a ON c.name_1 = a.variant
"""

REGION_PANEL_SQL = f"""
WITH clean AS (
  SELECT k.*, coalesce(a.canonical, k.admin1) AS region
  FROM (SELECT * FROM conflict_events WHERE country = 'Aramesh'
        QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1) k
  LEFT JOIN region_aliases a ON k.admin1 = a.variant
), cells AS (
  SELECT region, year, count(*) AS events, coalesce(sum(fatalities), 0) AS fatalities
  FROM clean WHERE year BETWEEN 2000 AND 2025 GROUP BY region, year
), grid AS (
  SELECT u.region, CAST(y.range AS INTEGER) AS year
  FROM (SELECT DISTINCT region FROM clean) u, range(2000, 2026) y
), statics AS (
  SELECT * FROM ({REGION_COVARIATES_SQL}) WHERE region IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY region_id) = 1
), sheet AS (
  SELECT * FROM ({MINING_SHEET_SQL}) WHERE region IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_no) = 1
)
SELECT g.region, g.year,
       CAST(coalesce(c.events, 0) AS BIGINT) AS events,
       CAST(coalesce(c.fatalities, 0) AS BIGINT) AS fatalities,
       CAST(g.year >= 2015 AS INTEGER) AS post2015,
       st.light_mean, st.cropl_mean, st.taux_chomage, st.nbr_site, st.taux_site,
       sh.gold_avg_pre2015, sh.gold_avg_post2015, sh.density_hab_km2, sh.hdi_2017,
       sh.terror_pre2015, sh.terror_post2015,
       CASE WHEN g.year >= 2015 THEN sh.gold_avg_post2015 ELSE sh.gold_avg_pre2015 END AS gold_sites
FROM grid g
LEFT JOIN cells c ON g.region IS NOT DISTINCT FROM c.region AND g.year = c.year
LEFT JOIN statics st ON g.region = st.region
LEFT JOIN sheet sh ON g.region = sh.region
"""

MODEL_FEATURES_SQL = f"""
SELECT region, year, ln(events + 1) AS log_events, ln(fatalities + 1) AS log_fatalities,
       CAST(cropl_mean * post2015 AS DOUBLE) AS cropl_mean_post,
       CAST(nbr_site * post2015 AS DOUBLE) AS nbr_site_post,
       CAST(hdi_2017 * post2015 AS DOUBLE) AS hdi_2017_post,
       CAST(density_hab_km2 * post2015 AS DOUBLE) AS density_post,
       CAST(taux_chomage * post2015 AS DOUBLE) AS unemp_post,
       CAST(light_mean * post2015 AS DOUBLE) AS light_post
FROM ({REGION_PANEL_SQL})
"""

PANEL_DESCRIBE_SQL = f"""
WITH p AS ({REGION_PANEL_SQL}), k AS (SELECT region, year, count(*) AS n FROM p GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT coalesce(region, chr(0))) AS BIGINT) AS units,
       CAST(count(DISTINCT year) AS BIGINT) AS periods,
       CAST((SELECT count(*) FROM k WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year,
       count(*) = count(DISTINCT coalesce(region, chr(0))) * count(DISTINCT year)
         AND (SELECT count(*) FROM k WHERE n > 1) = 0 AS balanced
FROM p
"""

CROSS_SECTION_SQL = f"""
SELECT region, CAST(sum(events) AS BIGINT) AS total_events,
       arg_min(light_mean, year) AS light_mean, arg_min(cropl_mean, year) AS cropl_mean,
       arg_min(taux_chomage, year) AS taux_chomage, arg_min(nbr_site, year) AS nbr_site
FROM ({REGION_PANEL_SQL}) GROUP BY region
"""

PERIOD_TOTALS_SQL = f"""
SELECT CAST(y.range AS INTEGER) AS year,
       CAST(coalesce(sum(p.events), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(p.fatalities), 0) AS BIGINT) AS fatalities
FROM range(2000, 2026) y LEFT JOIN ({REGION_PANEL_SQL}) p ON p.year = y.range
GROUP BY y.range
"""

EXPOSURE_TERCILES_SQL = f"""
SELECT region, year, nbr_site,
       CAST(CASE WHEN nbr_site IS NOT NULL THEN
         ntile(3) OVER (PARTITION BY nbr_site IS NULL ORDER BY nbr_site, region, year) END AS INTEGER)
         AS gold_tercile
FROM ({REGION_PANEL_SQL})
"""

DOSE_RESPONSE_SQL = f"""
SELECT CASE gold_tercile WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS gold_tercile,
       CASE WHEN year < 2015 THEN 'Before 2015' ELSE '2015 onward' END AS period,
       avg(events) AS mean_events
FROM ({EXPOSURE_TERCILES_SQL.replace("SELECT region, year, nbr_site,", "SELECT region, year, nbr_site, events,")})
WHERE gold_tercile IS NOT NULL
GROUP BY ALL
"""

DOSE_RESPONSE_BY_UNIT_SQL = f"""
WITH p AS ({REGION_PANEL_SQL}),
r AS (SELECT region, ntile(3) OVER (ORDER BY nbr_site, region) AS t
      FROM (SELECT DISTINCT region, nbr_site FROM p WHERE nbr_site IS NOT NULL))
SELECT CASE r.t WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS gold_tercile,
       CASE WHEN p.year < 2015 THEN 'Before 2015' ELSE '2015 onward' END AS period,
       avg(p.events) AS mean_events
FROM p JOIN r ON p.region = r.region
GROUP BY ALL
"""

PRE_POST_SPLIT_SQL = f"""
WITH p AS ({REGION_PANEL_SQL}),
s AS (SELECT coalesce(sum(events) FILTER (WHERE year >= 2015), 0) AS a,
             coalesce(sum(events) FILTER (WHERE year < 2015), 0) AS b FROM p),
r AS (SELECT '2015 onward' AS "group", a AS value, a + b AS total FROM s
      UNION ALL SELECT 'Before 2015', b, a + b FROM s)
SELECT "group", CAST(value AS BIGINT) AS value,
       CASE WHEN total > 0 THEN round_even(100.0 * value / total, 1) END AS pct,
       CASE WHEN total > 0 THEN printf('%s\n(%.1f%%)', "group", round_even(100.0 * value / total, 1)) END AS label
FROM r
"""

CATEGORY_SHARES_SQL = """
WITH clean AS (
  SELECT * FROM conflict_events WHERE country = 'Aramesh'
  QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1
), c AS (SELECT disorder_type, count(*) AS events FROM clean WHERE year BETWEEN 2000 AND 2025 GROUP BY 1),
p AS (SELECT disorder_type, events, round_even(100.0 * events / sum(events) OVER (), 1) AS pct FROM c)
SELECT disorder_type, CAST(events AS BIGINT) AS events, pct,
       regexp_replace(CAST(pct AS VARCHAR), '\\.0$', '') || '%' AS label
FROM p
"""
