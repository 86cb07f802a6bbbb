"""Grid panel, spillovers, forecasts and effects by mention, against plain calculations."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelworks.plans import forecast, geography, grid, models, spillover
from panelworks.plans.region_panel import build_region_panel
from panelworks.sources.tables import read_table
from tests.helpers import duckdb_with_tables
from tests.test_study_models import dense_fit

CODINGS_SQL = """
SELECT k.* REPLACE (upper(trim(k.country)) AS country, coalesce(a.canonical, k.admin1) AS admin1)
FROM (SELECT * FROM conflict_events WHERE upper(trim(country)) IN ('ARAMESH', 'BELLORIA', 'CORVANDA')
      QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1) k
LEFT JOIN region_aliases a ON k.admin1 = a.variant
"""


@pytest.fixture(scope="module")
def codings(spark, small):
    rows = duckdb_with_tables(small).execute(CODINGS_SQL).fetchdf()
    places = spark.createDataFrame(rows[["event_id_cnty", "longitude", "latitude"]].replace({np.nan: None}))
    return rows.merge(geography.projected(places, "longitude", "latitude").toPandas()[["event_id_cnty", "x_m", "y_m"]])


def test_effects_by_mention(spark, small):
    con = duckdb_with_tables(small)
    clean = con.execute(CODINGS_SQL.replace("'BELLORIA', 'CORVANDA'", "''")).fetchdf()
    panel = build_region_panel(spark, small).toPandas()
    words = {"gold", "miner", "miners", "mining"}
    speaks = [not words.isdisjoint(re.findall(r"[^\W_]+", (n or "").lower())) for n in clean.notes]
    found = models.gold_effect_by_mention(spark, small).toPandas().set_index("event_group")
    assert found.events.sum() == panel.events.sum() and found.events.min() > 0
    for group, rows in (("mining", clean[speaks]), ("other", clean[~np.array(speaks)])):
        counts = rows.assign(region=rows.admin1.fillna("")).groupby(["region", "year"]).size()
        events = [counts.get((r or "", y), 0) for r, y in zip(panel.region, panel.year, strict=True)]
        fitted = panel.assign(y=np.log1p(events), x=panel.nbr_site * panel.post2015)
        slopes, errors, n = dense_fit(fitted, "y", ["x"], "region")
        assert tuple(found.loc[group, ["events", "estimate", "std_error", "n"]]) == pytest.approx((sum(events), slopes[0], errors[0], n))


def test_mining_words(spark):
    texts = {"Gold-mine": True, "goldfield": False, "two MINERS.": True, "miner\u0301s": False, "gold2": False, "(mining)": True, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").rlike(models.MINING_WORDS)).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_no_estimate_without_events(spark, small):
    panel = build_region_panel(spark, small)
    nothing = spark.createDataFrame([], "region string, year int, notes string")
    found = {r.event_group: r for r in models.gold_effects_by_mention(panel, nothing).collect()}
    assert found["mining"].estimate is None and found["mining"].events == 0 and found["mining"].n == found["other"].n > 0


def test_spillovers(spark, small, codings):
    units = codings.assign(admin1=codings.admin1.fillna("")).groupby(["country", "admin1"])
    places = units[["x_m", "y_m"]].mean().dropna()
    events = codings.assign(admin1=codings.admin1.fillna("")).groupby(["country", "admin1", "year"]).size()
    rows = []
    for (country, admin1), place in places.iterrows():
        for year in range(2001, 2026):
            exposure = sum(
                events.get((*other, year - 1), 0) / max(1, np.hypot(*(there - place)) / 1000)
                for other, there in places.iterrows() if other[0] != country
            )
            rows.append((country, admin1, year, np.log1p(events.get((country, admin1, year), 0)), exposure))
    rows = pd.DataFrame(rows, columns=["country", "unit", "year", "y", "x"])
    found = spillover.cross_border_spillover(spark, small).toPandas().set_index("country")
    assert set(found.index) == set(rows.country)
    for country, own in rows.groupby("country"):
        slopes, errors, n = dense_fit(own, "y", ["x"], "unit")
        assert tuple(found.loc[country, ["coefficient", "std_error", "n"]]) == pytest.approx((slopes[0], errors[0], n))


def inside(x, y, rings):
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, np.roll(ring, -1, axis=0), strict=True):
            odd ^= (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return odd


def distance(x, y, rings):
    a = np.concatenate(rings)
    d = np.concatenate([np.roll(ring, -1, axis=0) for ring in rings]) - a
    length = np.maximum((d**2).sum(axis=1), 1e-12)
    t = np.clip((((x, y) - a) * d).sum(axis=1) / length, 0, 1)
    return np.hypot(*(a + t[:, None] * d - (x, y)).T).min() / 1000


def test_grid_panel(spark, small, codings):
    vertices = geography.projected(geography.outline_vertices(read_table(spark, small, "border_vertices")), "longitude", "latitude").toPandas()
    rings = {
        country: [ring.sort_values("seq")[["x_m", "y_m"]].to_numpy() for _, ring in own.groupby("ring_id")]
        for country, own in vertices.groupby("country_key")
    }
    panel = grid.grid_panel(spark, small).toPandas()
    lon, lat = (np.arange(np.floor(v.min() * 2), np.ceil(v.max() * 2) + 1) / 2 + 0.25 for v in (vertices.longitude, vertices.latitude))
    centres = spark.createDataFrame([(float(a), float(b)) for a in lon for b in lat], "lon double, lat double")
    expected = {}
    for c in geography.projected(centres, "lon", "lat").collect():
        owners = [name for name in sorted(rings) if inside(c.x_m, c.y_m, rings[name])]
        if owners:
            others = [distance(c.x_m, c.y_m, r) for name, r in rings.items() if name != owners[0]]
            expected[c.lon, c.lat] = owners[0], min(others)
    assert len(panel) == 26 * len(expected) > 0 and not panel.duplicated(["cell_lon", "cell_lat", "year"]).any()
    placed = codings.dropna(subset=["longitude", "latitude"])
    cells = placed.groupby([np.floor(placed.longitude * 2) / 2 + 0.25, np.floor(placed.latitude * 2) / 2 + 0.25, "year"])
    events, fatalities = cells.size(), cells.fatalities.sum()
    for r in panel.itertuples():
        country, km = expected[r.cell_lon, r.cell_lat]
        at = r.cell_lon, r.cell_lat, r.year
        assert (r.country, r.events, r.fatalities, r.post2015) == (country, events.get(at, 0), fatalities.get(at, 0), r.year >= 2015)
        assert r.dist_border_km == pytest.approx(km)


def test_forecasts_beat_last_year_and_use_only_earlier_years(spark, small):
    panel = build_region_panel(spark, small).select("region", "year", "events")
    found = forecast.forecasts(panel).toPandas()
    assert len(found) == 11 * panel.select("region").distinct().count() and (found.forecast >= 0).all()
    judged = found[found.year <= 2025]
    errors = [np.abs(np.log1p(judged[c]) - np.log1p(judged.events)).mean() for c in ("forecast", "naive")]
    assert errors[0] < errors[1]
    changed = panel.withColumn("events", F.when(F.col("year") >= 2020, F.col("events") * 3 + 7).otherwise(F.col("events"))).repartition(5)
    again = forecast.forecasts(changed).toPandas()
    both = found.merge(again, on=["region", "year"])
    early = both[both.year <= 2020]
    assert np.array_equal(early.forecast_x, early.forecast_y) and not np.allclose(both.forecast_x, both.forecast_y)
