"""The whole study: every table that it lists, against the job that returns the same result."""

from panelworks.plans import border_panel, charts, events, models, region_panel, robustness, study
from tests.helpers import assert_same_rows

JOBS = {
    "region_panel": models.model_panel,
    "border_panel": border_panel.build_border_panel,
    "panel_quality": events.region_panel_quality,
    "period_totals": region_panel.period_totals,
    "pre_post_split": region_panel.pre_post_split,
    "category_shares": region_panel.category_shares,
    "dose_response": region_panel.dose_response,
    "model_a": models.twoway_fe_baseline,
    "model_b": models.twoway_fe_full_controls,
    "model_c": models.twoway_fe_without_top_region,
    "model_d": models.twoway_fe_fatalities,
    "model_e": models.poisson_fe,
    "pooled_ols": models.pooled_ols_cross_section,
    "vif": models.vif_pooled,
    "correlations": models.correlations,
    "break_effect": models.break_effect,
    "placebo": models.placebo_breaks,
    "bootstrap": robustness.bootstrap_summary,
    "border_effects": border_panel.border_effect_by_country,
    "chart_data": charts.chart_data,
}


def test_every_table_of_the_study(spark, small, tmp_path):
    index = study.run_study(spark, small, str(tmp_path)).collect()
    assert [r.result for r in index] == list(JOBS)
    for row in index:
        written, expected = spark.read.parquet(row.path).toPandas(), JOBS[row.result](spark, small).toPandas()
        assert row.rows == len(expected) > 0 and list(written.columns) == list(expected.columns)
        assert_same_rows(written, expected)
