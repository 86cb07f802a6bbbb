"""The whole study from the raw inputs: both panels and every result table.

Both panels are built once and written as tables; every result is computed
from them and written under one output folder, so the study can be rerun
end to end and its tables read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelworks.operators.ols import ols_hc1, pair_correlations, variance_inflation
from panelworks.plans import border_panel as border
from panelworks.plans import charts, models
from panelworks.plans import region_panel as region
from panelworks.plans import robustness
from panelworks.operators.bootstrap import summarize_replicates
from panelworks.plans.events import FIRST_YEAR, LAST_YEAR, region_panel_quality
from panelworks.session import new_path

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def study_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every result table of the study, computed from the two written panels."""
    panel = models.model_panel(spark, folder)
    regions = region.collapse_regions(panel)
    border_panel = border.build_border_panel(spark, folder)
    excluded = models.top_region(panel)
    return {
        "region_panel": panel,
        "border_panel": border_panel,
        "panel_quality": region_panel_quality(spark, folder),
        "period_totals": region.yearly_totals(panel, FIRST_YEAR, LAST_YEAR),
        "pre_post_split": region.split_at_break(panel),
        "category_shares": region.category_shares(spark, folder),
        "dose_response": region.tercile_means(region.tercile_rows(panel)),
        "model_a": models.fit_region_fe(panel, "log_events", models.MODEL_A),
        "model_b": models.fit_region_fe(panel, "log_events", models.MODEL_B),
        "model_c": models.fit_region_fe(models.without_region(panel, excluded), "log_events", models.MODEL_A),
        "model_d": models.fit_region_fe(panel, "log_fatalities", models.MODEL_A),
        "model_e": models.poisson_region_fe(panel),
        "pooled_ols": ols_hc1(regions, "total_events", ["light_mean", "cropl_mean", "taux_chomage", "nbr_site"]),
        "vif": variance_inflation(panel, models.MODEL_B),
        "correlations": pair_correlations(
            regions,
            [("cropl_mean", "nbr_site"), ("cropl_mean", "total_events"), ("nbr_site", "total_events")],
        ),
        "break_effect": models.fit_break_effect(panel),
        "placebo": models.placebo_fits(panel),
        "bootstrap": summarize_replicates(robustness.bootstrap_model_a(panel)),
        "border_effects": border.border_effects(border_panel),
        "chart_data": charts.chart_data(spark, folder),
    }


def run_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every result table under ``output`` and return an index (result, rows, path)."""
    if output is None:
        output = new_path(spark, "study", folder)
    index = []
    for name, df in study_results(spark, folder).items():
        path = f"{output}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        index.append((name, rows, path))
    return spark.createDataFrame(index, INDEX_SCHEMA)


def full_study(spark: SparkSession, folder: str) -> DataFrame:
    return run_study(spark, folder)
