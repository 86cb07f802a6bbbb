"""Robustness of the gold-site effect: cluster bootstrap of Model A over regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.bootstrap import bootstrap_fits, resample_units, summarize_replicates
from panelworks.plans.models import MODEL_A, YEARS, model_panel, placebo_sample
from panelworks.plans.region_panel import BREAK_YEAR

BOOTSTRAP_REPLICATES = 500
BOOTSTRAP_SEED = 42
REQUIRED_TERMS = ["nbr_site_post", "cropl_mean_post"]


def cluster_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Which region fills each draw of each bootstrap replicate."""
    panel = model_panel(spark, folder)
    return resample_units(panel, "region", BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)


def bootstrap_model_a(panel: DataFrame) -> DataFrame:
    draws = resample_units(panel, "region", BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)
    return bootstrap_fits(
        panel, draws, "log_events", MODEL_A, "region", "year", REQUIRED_TERMS, periods=YEARS
    )


def cluster_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Model A slopes of every valid replicate."""
    return bootstrap_model_a(model_panel(spark, folder))


def bootstrap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per term: valid replicates, mean, 95% percentile interval, sign shares and two-sided p."""
    return summarize_replicates(cluster_bootstrap(spark, folder))


def bootstrap_placebo(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster bootstrap of the placebo fits: per fake break, the summary of the gold-site slope.

    The pre-break sample and fake indicators are those of the placebo fits;
    every break is refitted on the same 500 resamples of whole regions as
    the Model A bootstrap.  A replicate is valid when the placebo slope is
    estimated.  All breaks and replicates share the same Spark jobs.
    """
    panel = model_panel(spark, folder)
    draws = resample_units(panel, "region", BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)
    pre = placebo_sample(panel)
    fits = bootstrap_fits(
        pre, draws, "log_events", ["gold_fake_post"], "region", "year", ["gold_fake_post"],
        periods=[y for y in YEARS if y < BREAK_YEAR], by=["fake_break_year"],
    )
    return summarize_replicates(fits, by=["fake_break_year"]).select(
        F.col("fake_break_year").cast("int"), "valid", "mean", "ci_low", "ci_high",
        "share_le_0", "share_ge_0", "p_two_sided",
    )


CLUSTER_RESAMPLE_SQL = """
WITH clean AS (
  SELECT coalesce(a.canonical, k.admin1) AS region
  FROM (SELECT * FROM conflict_events WHERE country = 'Aramesh'
        QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1) k
  LEFT JOIN region_aliases a ON k.admin1 = a.variant
), units AS (
  SELECT region, CAST(row_number() OVER (ORDER BY region NULLS LAST) - 1 AS INTEGER) AS unit_index
  FROM (SELECT DISTINCT region FROM clean)
), g AS (SELECT count(*) AS n FROM units),
draws AS (
  SELECT CAST(b.range AS INTEGER) AS replicate, CAST(d.range AS INTEGER) AS draw
  FROM range(1, 501) b, range(1, (SELECT n FROM g) + 1) d
)
SELECT dr.replicate, dr.draw, u.unit_index, u.region
FROM draws dr JOIN units u
  ON u.unit_index = CAST(('0x' || substr(md5('42:' || dr.replicate || ':' || dr.draw), 1, 8))::UBIGINT
                         % (SELECT n FROM g) AS INTEGER)
"""
