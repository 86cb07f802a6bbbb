"""Physical plans: pushdown, pruning, no row-at-a-time Python and no single-task windows.

Work that grows with the event log must stay in native, partitioned
operators: filters and column selection reach the Parquet scan, no
row-at-a-time Python UDF runs over the rows, and no window runs without a
partition key (which would put every row in one task).
"""

import re

import pytest

from panelworks.plans import border_panel, events, region_panel

UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")
ROW_PYTHON = ("BatchEvalPython", "ArrowEvalPython")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def raw_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "conflict_events.parquet" in line]


JOBS = [
    events.cell_counts,
    events.country_year_totals,
    events.event_log_profile,
    events.canonicalize_region_names,
    events.region_panel_quality,
    border_panel.group_cell_stats,
    border_panel.unit_exposure,
    region_panel.exposure_terciles,
    region_panel.dose_response_by_unit,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_native_partitioned_plans(spark, small, job):
    plan = executed_plan(job(spark, small))
    assert not any(name in plan for name in ROW_PYTHON)
    assert not UNPARTITIONED_WINDOW.search(plan)


def test_country_filter_and_columns_reach_the_scan(spark, small):
    scans = raw_scans(executed_plan(events.cell_counts(spark, small)))
    assert scans
    for scan in scans:
        assert "EqualTo(country,Aramesh)" in scan
        schema = scan[scan.index("ReadSchema"):]
        for unused in ("notes", "actor1", "actor2", "source", "longitude", "ingested_at"):
            assert unused not in schema


def test_clean_log_build_prunes_columns(spark, small):
    clean = events.load_clean_events(spark, small, columns=["year", "fatalities"])
    for scan in raw_scans(executed_plan(clean)):
        assert "notes" not in scan[scan.index("ReadSchema"):]


def test_alias_map_is_broadcast_not_shuffled(spark, small):
    plan = executed_plan(events.cell_counts(spark, small))
    assert "BroadcastExchange" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle on the event id (first coding), one on the cell key.
    assert len(exchanges) == 2


def test_border_distance_reads_only_point_columns(spark, small):
    from panelworks.plans import geography

    plan = executed_plan(geography.border_distance(spark, small))
    assert not any(name in plan for name in ROW_PYTHON)
    scans = raw_scans(plan)
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema"):]
        for unused in ("notes", "actor1", "fatalities", "admin1", "ingested_at"):
            assert unused not in schema
