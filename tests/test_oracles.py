"""Relational jobs against SQL over the same tables (DuckDB)."""

import os

import pytest

from panelworks.plans import audits, border_panel, events, geography, region_panel, robustness
from tests.helpers import assert_same_rows, duckdb_with_tables

CASES = [
    ("dedup_events", events.dedup_events, events.CLEAN_EVENTS_SQL),
    ("canonicalize_region_names", events.canonicalize_region_names, events.CANONICAL_NAMES_SQL),
    ("cell_counts", events.cell_counts, events.CELL_COUNTS_SQL),
    ("country_year_totals", events.country_year_totals, events.COUNTRY_YEAR_TOTALS_SQL),
    ("event_log_profile", events.event_log_profile, events.EVENT_LOG_PROFILE_SQL),
    ("region_panel_quality", events.region_panel_quality, events.REGION_PANEL_QUALITY_SQL),
    ("count_revisions", audits.count_revisions, audits.COUNT_REVISIONS_SQL),
    ("expected_final_counts", audits.expected_final_counts, audits.FINAL_COUNTS_SQL),
    ("reconcile_event_logs", audits.reconcile_event_logs, audits.LOG_DIFFERENCES_SQL),
    ("build_region_panel", region_panel.build_region_panel, region_panel.REGION_PANEL_SQL),
    ("export_panel_csv", region_panel.export_panel_csv, region_panel.REGION_PANEL_SQL),
    ("ingest_mining_sheet", region_panel.ingest_mining_sheet, region_panel.MINING_SHEET_SQL),
    ("ingest_region_covariates", region_panel.ingest_region_covariates, region_panel.REGION_COVARIATES_SQL),
    ("model_features", region_panel.model_features, region_panel.MODEL_FEATURES_SQL),
    ("panel_describe", region_panel.panel_describe, region_panel.PANEL_DESCRIBE_SQL),
    ("cross_section", region_panel.cross_section, region_panel.CROSS_SECTION_SQL),
    ("period_totals", region_panel.period_totals, region_panel.PERIOD_TOTALS_SQL),
    ("pre_post_split", region_panel.pre_post_split, region_panel.PRE_POST_SPLIT_SQL),
    ("category_shares", region_panel.category_shares, region_panel.CATEGORY_SHARES_SQL),
    ("exposure_terciles", region_panel.exposure_terciles, region_panel.EXPOSURE_TERCILES_SQL),
    ("dose_response", region_panel.dose_response, region_panel.DOSE_RESPONSE_SQL),
    ("dose_response_by_unit", region_panel.dose_response_by_unit, region_panel.DOSE_RESPONSE_BY_UNIT_SQL),
    ("group_cell_stats", border_panel.group_cell_stats, border_panel.GROUP_CELL_STATS_SQL),
    ("unit_exposure", border_panel.unit_exposure, border_panel.UNIT_EXPOSURE_SQL),
    ("build_border_panel", border_panel.build_border_panel, border_panel.BORDER_PANEL_SQL),
    ("study_outline_filter", geography.study_outline_filter, geography.STUDY_OUTLINE_SQL),
    ("cluster_resample", robustness.cluster_resample, robustness.CLUSTER_RESAMPLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small, name, job, sql):
    actual = job(spark, small).toPandas()
    expected = duckdb_with_tables(small).execute(sql).fetchdf()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name,job,sql", CASES[:11], ids=[c[0] for c in CASES[:11]])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables in the data folder")
    actual = job(spark, folder).toPandas()
    expected = duckdb_with_tables(folder).execute(sql).fetchdf()
    assert_same_rows(actual, expected)
