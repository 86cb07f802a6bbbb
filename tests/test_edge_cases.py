"""Small hand-built inputs with the awkward rows: duplicates, nulls, ties, bad text."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.functions.geo import utm_columns
from panelworks.operators import spatial
from panelworks.operators.bootstrap import bootstrap_fits, draw_index
from panelworks.operators.ranking import global_row_number, near_equal_bucket
from panelworks.operators.spatial import nearest_outline, ring_segments
from panelworks.plans.events import clean_country_events
from panelworks.plans.region_panel import assemble_region_panel, mining_sheet_rows, tercile_rows
from panelworks.sources.sheet import positional_rows
from panelworks.sources.tables import CONFLICT_EVENTS, REGION_ALIASES

T0 = dt.datetime(2020, 1, 1)


def event(eid, order, country, admin1, year, fatalities=None, lon=0.0, lat=0.0):
    return (eid, order, country, admin1, year, T0, "Organized violence", "a", None,
            fatalities, lon, lat, "s", None, T0)


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame([("Sud Lure", "Sud-Lure"), ("Sud-Lure", "Sud-Lure")], REGION_ALIASES)


def test_clean_log_rules(spark, aliases):
    rows = [
        event("E1", 5, "Aramesh", "Sud Lure", 2010, 3),
        event("E1", 2, "Aramesh", "Sud-Lure", 2010, 7),   # lower row_order wins
        event("E1", 2, "Aramesh", "Sud-Lure", 2010, 7),   # exact copy
        event("E2", 1, "Belloria", "X", 2011, 1),          # filtered out before dedup
        event("E2", 9, "Aramesh", None, 2011, None),       # kept: first Aramesh coding
    ]
    raw = spark.createDataFrame(rows, CONFLICT_EVENTS)
    clean = {r["event_id_cnty"]: r for r in clean_country_events(raw, aliases).collect()}
    assert clean["E1"]["row_order"] == 2 and clean["E1"]["fatalities"] == 7
    assert clean["E1"]["region"] == "Sud-Lure"
    assert clean["E2"]["row_order"] == 9 and clean["E2"]["region"] is None


def test_panel_zero_fill_and_units(spark, aliases):
    rows = [
        event("A1", 1, "Aramesh", "Boro", 2001, None),
        event("A2", 2, "Aramesh", "Boro", 2001, None),    # all-null fatalities -> 0
        event("A3", 3, "Aramesh", "Diga", 1998, 4),       # only outside the period
        event("A4", 4, "Aramesh", None, 2003, 2),         # null region is a unit
    ]
    clean = clean_country_events(spark.createDataFrame(rows, CONFLICT_EVENTS), aliases)
    covs = spark.createDataFrame([("Boro", 1.0, 0.1, 2.0, 10, 1.0)],
                                 "region string, light_mean double, cropl_mean double, taux_chomage double, nbr_site int, taux_site double")
    for c in ["gold_avg_pre2015", "gold_avg_post2015", "density_hab_km2", "hdi_2017", "terror_pre2015", "terror_post2015"]:
        covs = covs.withColumn(c, F.lit(1.0))
    panel = assemble_region_panel(clean, covs, 2000, 2004, 2003).toPandas()
    assert len(panel) == 3 * 5
    boro = panel[(panel.region == "Boro") & (panel.year == 2001)].iloc[0]
    assert boro.events == 2 and boro.fatalities == 0
    assert panel[panel.region == "Diga"].events.sum() == 0
    assert panel[panel.region.isna()].events.sum() == 1
    assert panel[panel.region == "Diga"].nbr_site.isna().all()


def test_sheet_parsing_and_width(spark, aliases):
    cells = [f"c{i:02d}" for i in range(1, 18)]
    header = [(1, *["h"] * 17), (2, *[None] * 17)]
    body = [(3, "Sud Lure", *["1"] * 10, " 4.5 ", "4,2", "n/d", "-", "", "?"),
            (4, "Total", *[None] * 16)]
    sheet = spark.createDataFrame(header + body, ["row_no", *cells])
    got = {r["row_no"]: r for r in mining_sheet_rows(sheet, aliases).collect()}
    assert set(got) == {3, 4}
    assert got[3]["region"] == "Sud-Lure"
    assert got[3]["gold_avg_pre2015"] == 4.5
    assert got[3]["gold_avg_post2015"] is None and got[3]["density_hab_km2"] is None
    with pytest.raises(ValueError):
        positional_rows(sheet.drop("c17"), 17, 2)


def test_terciles_ties_and_nulls(spark):
    rows = [(f"r{i % 5}", 2000 + i // 5, [3, 1, 1, None, 2][i % 5]) for i in range(20)]
    df = spark.createDataFrame(rows, "region string, year int, nbr_site int")
    got = tercile_rows(df).toPandas()
    assert got[got.nbr_site.isna()].gold_tercile.isna().all()
    ranked = got.dropna(subset=["nbr_site"]).sort_values(["nbr_site", "region", "year"])
    assert list(ranked.gold_tercile) == [1] * 6 + [2] * 5 + [3] * 5


def test_global_row_number_and_buckets(spark):
    df = spark.range(338).select((F.col("id") * 7919 % 338).alias("v"))
    got = global_row_number(df, [F.col("v")], total_name="n").withColumn(
        "b", near_equal_bucket(F.col("row_number"), F.col("n"), 3)
    ).toPandas()
    assert (got.sort_values("v").row_number.to_numpy() == np.arange(338)).all()
    assert got.b.value_counts().sort_index().tolist() == [113, 113, 112]


def test_draw_hash(spark):
    row = spark.range(1).select(draw_index(42, F.lit(1), F.lit(1), F.lit(10 ** 12)).alias("d")).first()
    assert row["d"] == 794974939


def test_single_unit_draw_is_invalid(spark):
    rows = [(f"u{u}", t, float(u + t), float(u) * (t > 1), float(u % 2) * (t > 1)) for u in range(3) for t in range(4)]
    panel = spark.createDataFrame(rows, "region string, year int, y double, a double, b double")
    draws = spark.createDataFrame(
        [(1, d, "u0") for d in range(1, 4)] + [(2, 1, "u0"), (2, 2, "u1"), (2, 3, "u2")],
        "replicate int, draw int, region string",
    )
    out = bootstrap_fits(panel, draws, "y", ["a", "b"], "region", "year", ["a"]).toPandas()
    assert set(out.replicate) == {2}


def test_utm_and_segment_distance(spark):
    pts = spark.createDataFrame([(-3.0, 0.0), (0.0, 0.0), (-3.0, 45.0)], "lon double, lat double")
    x, y = utm_columns("lon", "lat")
    got = pts.select(x.alias("x"), y.alias("y")).collect()
    assert got[0]["x"] == pytest.approx(500000.0) and got[0]["y"] == pytest.approx(0.0, abs=1e-6)
    assert got[1]["x"] == pytest.approx(833978.557, abs=1e-3)
    assert got[2]["y"] == pytest.approx(4982950.400, abs=1e-3)
    verts = spark.createDataFrame([("B", 1, 1, 0.0, 0.0), ("B", 1, 2, 10.0, 0.0)],
                                  "g string, ring int, seq int, x double, y double")
    points = spark.createDataFrame([("p1", "A", 3.0, 4.0), ("p2", "A", 13.0, 4.0), ("p3", "B", 3.0, 4.0),
                                    ("p4", "A", None, 1.0)], "id string, g string, x double, y double")
    segs = ring_segments(verts, "g", "ring", "seq", "x", "y")
    d = {r["id"]: r["distance"] for r in nearest_outline(points, "g", "x", "y", segs).collect()}
    assert d["p1"] == pytest.approx(4.0) and d["p2"] == pytest.approx(5.0)
    assert d["p3"] is None and d["p4"] is None


def test_nearest_outline_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    verts = []
    for ring, g in enumerate(["A", "B", "C"]):
        ang = np.sort(rng.uniform(0, 2 * np.pi, 150))
        cx, cy = rng.uniform(-50, 50, 2)
        xs, ys = cx + 30 * np.cos(ang), cy + 20 * np.sin(ang)
        for s in range(151):
            verts.append((g, ring, s + 1, float(xs[s % 150]), float(ys[s % 150])))
    pts = [(f"p{i}", "ABC"[i % 3], float(a), float(b)) for i, (a, b) in enumerate(rng.uniform(-120, 120, (300, 2)))]
    vdf = spark.createDataFrame(verts, "g string, ring int, seq int, x double, y double")
    pdf = spark.createDataFrame(pts, "id string, g string, x double, y double")
    segs = ring_segments(vdf, "g", "ring", "seq", "x", "y")
    got = {r["id"]: r["distance"] for r in nearest_outline(pdf, "g", "x", "y", segs).collect()}
    chunked = {r["id"]: r["distance"] for r in nearest_outline(
        pdf, "g", "x", "y", segs, key="id", max_segments=100).collect()}
    assert chunked == pytest.approx(got, rel=1e-12)
    stepped = {r["id"]: r["distance"] for r in nearest_outline(
        pdf, "g", "x", "y", segs, bound_cells=5).collect()}
    assert stepped == pytest.approx(got, rel=1e-12)
    # Small tiles, few points per co-group (so busy tiles are salted), small bound steps.
    tiled = {r["id"]: r["distance"] for r in nearest_outline(
        pdf, "g", "x", "y", segs, key="id", max_segments=100, tile_segments=16,
        points_per_group=25, bound_cells=40).collect()}
    assert tiled == pytest.approx(got, rel=1e-12)
    # So many tiles that their summary takes two levels of runs.
    monkeypatch.setattr(spatial, "BLOCK_FANOUT", 4)
    monkeypatch.setattr(spatial, "MAX_TILE_SUMMARY_BYTES", 640)
    levels = {r["id"]: r["distance"] for r in nearest_outline(
        pdf, "g", "x", "y", segs, key="id", max_segments=100, tile_segments=4).collect()}
    assert levels == pytest.approx(got, rel=1e-12)
    v = np.array([(v[1], v[2], v[3], v[4]) for v in verts])
    groups = np.array([v[0] for v in verts])
    for pid, g, px, py in pts:
        best = np.inf
        for ring in range(3):
            sel = (v[:, 0] == ring) & (groups != g)
            r = v[sel][np.argsort(v[sel][:, 1])]
            a, b = r[:-1, 2:], r[1:, 2:]
            d = b - a
            t = np.clip(((px - a[:, 0]) * d[:, 0] + (py - a[:, 1]) * d[:, 1]) / (d**2).sum(1), 0, 1)
            q = a + t[:, None] * d
            if len(q):
                best = min(best, np.sqrt(((q - [px, py]) ** 2).sum(1)).min())
        assert got[pid] == pytest.approx(best, rel=1e-12)


def test_results_ignore_row_order_and_partitioning(spark, small):
    """The clean log, a global numbering and a two-way fit do not depend on input order or partitions."""
    from panelworks.operators.fixed_effects import TwoWayFE
    from panelworks.plans import models
    from panelworks.sources.tables import read_table

    raw = read_table(spark, small, "conflict_events")
    aliases = read_table(spark, small, "region_aliases")
    base = clean_country_events(raw, aliases).toPandas()
    panel = models.model_panel(spark, small)
    fit = TwoWayFE(panel, "log_events", models.MODEL_A, "region", "year").fit().fits[()].beta
    for parts, seed in [(1, 1), (5, 2), (13, 3)]:
        shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
        again = clean_country_events(shuffled, aliases).toPandas()
        cols = list(base.columns)
        assert base.sort_values(cols).reset_index(drop=True).equals(
            again.sort_values(cols).reset_index(drop=True)
        )
        moved = panel.orderBy(F.rand(seed)).repartition(parts)
        refit = TwoWayFE(moved, "log_events", models.MODEL_A, "region", "year").fit().fits[()].beta
        np.testing.assert_allclose(refit, fit, rtol=1e-10)
        numbered = global_row_number(
            moved.select("region", "year"), [F.col("region"), F.col("year")], name="pos",
            partitions=parts + 2,
        ).toPandas().sort_values("pos")
        assert list(numbered.pos) == list(range(len(numbered)))
        keys = list(zip(numbered.region.fillna(""), numbered.year))
        assert keys == sorted(keys)
