"""The study's regressions on the region panel.

Model A regresses log events on cropland, gold-site and HDI exposure after
the break with region and year effects and region-clustered errors.  B adds
density, unemployment and night lights; C leaves out the region with the most
events; D uses log fatalities; E is a Poisson fit of the counts.  The pooled
cross-section OLS, the VIF check and the correlations describe the
covariates without fixed effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.functions.numbers import interact, log_plus_one, post_indicator
from panelworks.operators.fixed_effects import TwoWayFE
from panelworks.operators.joins import join_null_safe
from panelworks.operators.ols import ols_hc1, pair_correlations, variance_inflation
from panelworks.operators.poisson import poisson_fe as fit_poisson
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR, load_clean_events
from panelworks.plans.region_panel import (
    BREAK_YEAR,
    build_region_panel,
    collapse_regions,
    region_covariates_by_name,
    with_model_columns,
)
from panelworks.operators.panel import cell_counts as count_cells

MODEL_A = ["cropl_mean_post", "nbr_site_post", "hdi_2017_post"]
MODEL_B = MODEL_A + ["density_post", "unemp_post", "light_post"]
PLACEBO_BREAKS = [2005, 2008, 2010, 2012]
YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1))


def model_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Region panel (written as a table) with the model columns added."""
    return with_model_columns(build_region_panel(spark, folder))


def fit_region_fe(
    panel: DataFrame, y: str, xs: Sequence[str], periods: Sequence[int] = YEARS
) -> DataFrame:
    """Two-way fixed effects by region and year with region-clustered errors."""
    return TwoWayFE(panel, y, xs, "region", "year", periods=periods).fit().coefficients()


def top_region(panel: DataFrame) -> str | None:
    """Non-null region with the largest total events, ties to the smallest name."""
    row = (
        panel.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("events").alias("_total"))
        .orderBy(F.col("_total").desc(), F.col("region").asc())
        .first()
    )
    return None if row is None else row["region"]


def twoway_fe_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return fit_region_fe(model_panel(spark, folder), "log_events", MODEL_A)


def twoway_fe_full_controls(spark: SparkSession, folder: str) -> DataFrame:
    return fit_region_fe(model_panel(spark, folder), "log_events", MODEL_B)


def twoway_fe_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    return fit_region_fe(model_panel(spark, folder), "log_fatalities", MODEL_A)


def without_region(panel: DataFrame, region: str | None) -> DataFrame:
    if region is None:
        return panel
    return panel.filter(~F.col("region").eqNullSafe(F.lit(region)))


def twoway_fe_without_top_region(
    spark: SparkSession, folder: str, excluded: str | None = None
) -> DataFrame:
    panel = model_panel(spark, folder)
    if excluded is None:
        excluded = top_region(panel)
    return fit_region_fe(without_region(panel, excluded), "log_events", MODEL_A)


def poisson_region_fe(panel: DataFrame) -> DataFrame:
    return fit_poisson(panel, "events", MODEL_A, "region", "year")


def poisson_fe(spark: SparkSession, folder: str) -> DataFrame:
    return poisson_region_fe(model_panel(spark, folder))


def fit_break_effect(panel: DataFrame, break_year: int = BREAK_YEAR) -> DataFrame:
    """Gold-site exposure after the true break, alone, on the full panel."""
    exposed = panel.withColumn("gold_post", interact("nbr_site", post_indicator("year", break_year)))
    return fit_region_fe(exposed, "log_events", ["gold_post"])


def break_effect(spark: SparkSession, folder: str, break_year: int = BREAK_YEAR) -> DataFrame:
    return fit_break_effect(model_panel(spark, folder), break_year)


def yearly_gold_effects(panel: DataFrame, base_year: int = BREAK_YEAR - 1) -> DataFrame:
    """Gold-site effect of every year relative to ``base_year``, all years fitted together."""
    years = {f"gold_{year}": year for year in YEARS if year != base_year}
    exposed = panel.where("nbr_site is not null").withColumns(
        {name: F.when(F.col("year") == year, F.col("nbr_site")).otherwise(0) for name, year in years.items()}
    )
    return fit_region_fe(exposed, "log_events", list(years)).select(
        F.substring_index("term", "_", -1).cast("int").alias("year"), "estimate", "std_error", "p_value", "n"
    )


def gold_effect_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_gold_effects(model_panel(spark, folder))


# One of these words, in letters of either case; a word ends where no letter, mark or digit follows.
MINING_WORDS = r"(?i)(?<![\p{L}\p{M}\p{Nd}])(gold|miners?|mining)(?![\p{L}\p{M}\p{Nd}])"


def gold_effects_by_mention(panel: DataFrame, clean: DataFrame) -> DataFrame:
    """Gold-site effect on events whose notes speak of mining, and on all others.

    ``clean`` is the clean log that ``panel`` was built from.  Both groups are
    counted on the panel's full grid and fitted in the same jobs.  Without
    events in the fitted rows a group has no estimate.
    """
    mining = count_cells(clean.where(F.col("notes").rlike(MINING_WORDS)), ["region", "year"], count_name="_mining")
    cells = join_null_safe(panel.select("region", "year", "events", "nbr_site", "post2015"), mining, ["region", "year"], "left")
    mining = F.coalesce("_mining", F.lit(0))
    groups = F.explode(F.array(
        F.struct(F.lit("mining").alias("event_group"), mining.alias("events")),
        F.struct(F.lit("other").alias("event_group"), (F.col("events") - mining).alias("events")),
    ))
    rows = cells.select("region", "year", interact("nbr_site", "post2015").alias("gold_post"), groups.alias("g")).select("*", "g.*")
    rows = rows.withColumn("log_events", log_plus_one("events"))
    totals = rows.groupBy("event_group").agg(
        F.sum("events").alias("events"), F.sum(F.when(F.col("gold_post").isNotNull(), F.col("events"))).alias("_used")
    )
    both = panel.sparkSession.createDataFrame([("mining",), ("other",)], "event_group string")
    fits = TwoWayFE(rows, "log_events", ["gold_post"], "region", "year", by=["event_group"], periods=YEARS).fit()
    found = both.join(totals, "event_group", "left").join(fits.coefficients(), "event_group", "left")
    return found.select(
        "event_group", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        *[F.when(F.col("_used") > 0, F.col(c)).alias(c) for c in ("estimate", "std_error", "p_value")],
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def gold_effect_by_mention(spark: SparkSession, folder: str) -> DataFrame:
    return gold_effects_by_mention(
        build_region_panel(spark, folder), load_clean_events(spark, folder, columns=["year", "notes"])
    )


def placebo_sample(
    panel: DataFrame,
    fake_breaks: Sequence[int] = PLACEBO_BREAKS,
    true_break: int = BREAK_YEAR,
) -> DataFrame:
    """Rows before the true break, repeated per ``fake_break_year``, with ``gold_fake_post``.

    The sample is cut at the true break before the fake indicator is built.
    """
    pre = panel.filter(F.col("year") < true_break).withColumn(
        "fake_break_year", F.explode(F.array(*[F.lit(b) for b in fake_breaks]))
    )
    return pre.withColumn(
        "gold_fake_post",
        interact("nbr_site", (F.col("year") >= F.col("fake_break_year")).cast("int")),
    )


def placebo_fits(
    panel: DataFrame,
    fake_breaks: Sequence[int] = PLACEBO_BREAKS,
    true_break: int = BREAK_YEAR,
) -> DataFrame:
    """Gold-site effect at each fake break, fitted on years before the true break only.

    Every fake break is a group of one grouped fit, so all breaks share the
    same Spark jobs.
    """
    pre = placebo_sample(panel, fake_breaks, true_break)
    fits = TwoWayFE(
        pre, "log_events", ["gold_fake_post"], "region", "year",
        by=["fake_break_year"], periods=[y for y in YEARS if y < true_break],
    ).fit()
    return fits.coefficients().select(
        F.col("fake_break_year").cast("int"),
        F.col("estimate").alias("coefficient"),
        "std_error", "p_value", "n",
    )


def placebo_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return placebo_fits(model_panel(spark, folder))


def within_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Log events and Model A's regressors with region and year effects removed."""
    fe = TwoWayFE(model_panel(spark, folder), "log_events", MODEL_A, "region", "year",
                  periods=YEARS).fit()
    return fe.transformed().select(
        "region", "year",
        F.col("log_events_tilde").alias("y_tilde"),
        *[F.col(f"{x}_tilde") for x in MODEL_A],
    )


def cluster_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-region score of each estimated Model A regressor (x~ times residual)."""
    fe = TwoWayFE(model_panel(spark, folder), "log_events", MODEL_A, "region", "year",
                  periods=YEARS).fit()
    fit = fe.single
    kept = [(j, x) for j, x in enumerate(MODEL_A) if fit is not None and fit.kept[j]]
    scores = fe.unit_scores()
    if not kept:
        return scores.select("region", F.lit(None).cast("string").alias("term"),
                             F.lit(None).cast("double").alias("score")).limit(0)
    rows = F.explode(
        F.array(*[F.struct(F.lit(x).alias("term"), F.col(f"_s_{j}").alias("score")) for j, x in kept])
    )
    return scores.select("region", rows.alias("s")).select("region", "s.term", "s.score")


def unbalanced_panel(spark: SparkSession, folder: str, break_year: int = BREAK_YEAR) -> DataFrame:
    """Region-year cells that have events (no zero-filling), with covariates and model columns."""
    clean = load_clean_events(spark, folder, columns=["year", "fatalities"]).filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    cells = count_cells(clean, ["region", "year"], ["fatalities"])
    cells = cells.join(region_covariates_by_name(spark, folder), "region", "left")
    cells = cells.withColumn("post2015", post_indicator("year", break_year))
    return with_model_columns(cells)


def unbalanced_twoway_fe(spark: SparkSession, folder: str) -> DataFrame:
    return fit_region_fe(unbalanced_panel(spark, folder), "log_events", MODEL_A)


def pooled_ols_cross_section(spark: SparkSession, folder: str) -> DataFrame:
    """Total events on light, cropland, unemployment and gold sites across regions (HC1)."""
    regions = collapse_regions(build_region_panel(spark, folder))
    return ols_hc1(regions, "total_events", ["light_mean", "cropl_mean", "taux_chomage", "nbr_site"])


def vif_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return variance_inflation(model_panel(spark, folder), MODEL_B)


def correlations(spark: SparkSession, folder: str) -> DataFrame:
    regions = collapse_regions(build_region_panel(spark, folder))
    return pair_correlations(
        regions,
        [("cropl_mean", "nbr_site"), ("cropl_mean", "total_events"), ("nbr_site", "total_events")],
    )


BATTERY_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("gold_post_coef", T.DoubleType()),
        T.StructField("gold_post_p", T.StringType()),
        T.StructField("cropland_post_p", T.DoubleType()),
        T.StructField("hdi_post_coef", T.DoubleType()),
        T.StructField("hdi_post_p", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def _format_p(p: float | None) -> str | None:
    if p is None:
        return None
    return "<0.0001" if p < 0.0001 else f"{p:.4f}"


def model_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Models A-E on one written panel; one summary row per model."""
    panel = model_panel(spark, folder)
    excluded = top_region(panel)
    fits = {
        "A": fit_region_fe(panel, "log_events", MODEL_A),
        "B": fit_region_fe(panel, "log_events", MODEL_B),
        "C": fit_region_fe(without_region(panel, excluded), "log_events", MODEL_A),
        "D": fit_region_fe(panel, "log_fatalities", MODEL_A),
        "E": poisson_region_fe(panel),
    }
    rows = []
    for model, table in fits.items():
        by_term = {r["term"]: r for r in table.collect()}
        gold = by_term.get("nbr_site_post")
        crop = by_term.get("cropl_mean_post")
        hdi = by_term.get("hdi_2017_post")
        n = next((r["n"] for r in by_term.values()), None)
        rows.append(
            (
                model,
                gold["estimate"] if gold else None,
                _format_p(gold["p_value"]) if gold else None,
                crop["p_value"] if crop else None,
                hdi["estimate"] if hdi else None,
                hdi["p_value"] if hdi else None,
                n,
            )
        )
    return spark.createDataFrame(rows, BATTERY_SCHEMA)
