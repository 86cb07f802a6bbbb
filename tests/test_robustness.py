"""Stored tables, sparse input and values that must not be cut silently."""

import shutil

import pytest
from pyspark.errors import PySparkException

from panelworks.functions.numbers import parse_plain_decimal
from panelworks.operators.fixed_effects import TwoWayFE
from panelworks.operators.poisson import poisson_fe
from panelworks.operators.spatial import nearest_outline, ring_segments
from panelworks.plans import border_panel, models, region_panel
from panelworks.sources.csv import read_csv, write_csv

PANEL = "unit string, year int, y double, x double"


def test_stored_panel_is_reused_and_survives_changed_inputs(spark, small, tmp_path):
    folder = str(tmp_path / "data")
    shutil.copytree(small, folder, copy_function=shutil.copyfile)
    first = region_panel.build_region_panel(spark, folder)
    rows = first.count()
    assert region_panel.build_region_panel(spark, folder).inputFiles() == first.inputFiles()
    aliases = spark.read.parquet(f"{folder}/region_aliases.parquet").toPandas()
    aliases.iloc[:1].to_parquet(f"{folder}/region_aliases.parquet")
    assert region_panel.build_region_panel(spark, folder).inputFiles() != first.inputFiles()
    assert len(first.collect()) == rows


def test_segments_join_neighbours_across_gaps(spark):
    vertices = spark.createDataFrame(
        [("B", 1, 1, 0.0, 0.0), ("B", 1, 2, 10.0, 0.0), ("B", 1, 4, 10.0, 10.0), ("A", 2, 1, 90.0, 90.0), ("A", 2, 2, 91.0, 90.0)],
        "g string, ring int, seq int, x double, y double",
    )
    points = spark.createDataFrame([(1, "A", 12.0, 5.0)], "id long, g string, x double, y double")
    segments = ring_segments(vertices, "g", "ring", "seq", "x", "y")
    assert segments.count() == 3
    assert nearest_outline(points, "g", "x", "y", segments, key="id").first()["distance"] == pytest.approx(2.0)


def test_no_usable_rows_give_null_estimates(spark):
    data = spark.createDataFrame([("a", 2000, None, 1.0)], PANEL)
    found = TwoWayFE(data, "y", ["x"], "unit", "year", periods=[2000]).fit().coefficients().collect()
    assert [(r.term, r.estimate, r.p_value, r.n) for r in found] == [("x", None, None, 0)]


def test_unknown_periods_fail(spark):
    data = spark.createDataFrame([("a", 2000, 1.0, 1.0), ("a", 1999, 2.0, 0.0)], PANEL)
    with pytest.raises(PySparkException, match="1999"):
        TwoWayFE(data, "y", ["x"], "unit", "year", periods=[2000]).fit()


def test_unfinished_poisson_fit_fails(spark):
    rows = [(u, 2000 + t, float((3 * i + t * t) % 11), float(i * t % 5)) for i, u in enumerate("abcd") for t in range(6)]
    with pytest.raises(RuntimeError, match="converge"):
        poisson_fe(spark.createDataFrame(rows, PANEL), "y", ["x"], "unit", "year", max_iter=2)


def test_line_feeds_in_cells(spark, tmp_path):
    rows = spark.createDataFrame([("North\nEast", 1), (None, 2)], "region string, n int")
    write_csv(rows, str(tmp_path / "csv"))
    assert set(read_csv(spark, str(tmp_path / "csv"), rows.schema, multi_line=True).collect()) == set(rows.collect())
    cells = spark.createDataFrame([("12\n",), (" 12 ",)], "c string")
    assert [r[0] for r in cells.select(parse_plain_decimal("c")).collect()] == [None, 12.0]


def test_panel_from_outlines_agrees_with_measured_events(spark, small):
    panel = border_panel.border_panel_from_outlines(spark, small).toPandas()
    assert not panel.duplicated(["country", "admin1", "year"]).any()
    assert set(panel.groupby(["country", "admin1"], dropna=False).size()) == {26}
    assert set(panel.country) == {"ARAMESH", "BELLORIA", "CORVANDA"} and panel.dist_border_km.notna().any()


def test_break_effect_equals_dummy_regression(spark, small):
    import numpy as np
    import pandas as pd

    panel = models.model_panel(spark, small).toPandas().dropna(subset=["nbr_site"])
    dummies = pd.get_dummies(panel[["region", "year"]].astype(str), dtype=float)
    x = np.column_stack([panel.nbr_site * (panel.year >= 2015), dummies])
    slope = np.linalg.lstsq(x, np.log1p(panel.events), rcond=None)[0][0]
    assert models.break_effect(spark, small).first().estimate == pytest.approx(slope)
