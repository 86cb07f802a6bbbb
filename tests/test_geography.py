"""Events outside their country against winding angles and densely sampled outlines."""

import numpy as np
import pytest

from panelworks.plans.border_panel import border_panel_from_outlines
from panelworks.plans.geography import border_distance, events_outside_country, misplaced_events, project_points, projected
from panelworks.sources.tables import read_table
from tests.helpers import duckdb_with_tables

FIRST_CODINGS_SQL = """
SELECT *, upper(trim(country)) AS name FROM conflict_events
QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1
"""


def transverse_mercator(lon, lat):
    """UTM zone 30N by the usual series in powers of the distance from the central meridian."""
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    p, dl = np.radians(lat), np.radians(lon + 3)
    n, t, c = a / np.sqrt(1 - e2 * np.sin(p) ** 2), np.tan(p) ** 2, e2 / (1 - e2) * np.cos(p) ** 2
    x = dl * np.cos(p)
    steps = np.linspace(0, 1, 20001)[:, None] * p
    arc = np.trapezoid(a * (1 - e2) / (1 - e2 * np.sin(steps) ** 2) ** 1.5, steps, axis=0)
    east = n * (x + (1 - t + c) * x**3 / 6 + (5 - 18 * t + t**2 + 72 * c - 58 * e2 / (1 - e2)) * x**5 / 120)
    north = arc + n * np.tan(p) * (
        x**2 / 2 + (5 - t + 9 * c + 4 * c**2) * x**4 / 24 + (61 - 58 * t + t**2 + 600 * c - 330 * e2 / (1 - e2)) * x**6 / 720
    )
    return 500_000 + 0.9996 * east, 0.9996 * north


def test_projected_points(spark, small):
    events = duckdb_with_tables(small).execute(FIRST_CODINGS_SQL).fetchdf().set_index("event_id_cnty")
    found = project_points(spark, small).toPandas().set_index("event_id_cnty").loc[events.index]
    placed = (events.longitude.notna() & events.latitude.notna()).to_numpy()
    assert len(found) == len(events) and found.x_m.isna().to_numpy().tolist() == (~placed).tolist()
    lon, lat = events.longitude[placed].to_numpy(), events.latitude[placed].to_numpy()
    error = np.hypot(*(found.loc[placed, ["x_m", "y_m"]].to_numpy() - np.column_stack(transverse_mercator(lon, lat))).T)
    # The series leaves out terms from the seventh power on.
    assert (error < 0.001 + 6_400_000 * np.radians(np.abs(lon + 3)) ** 7 / 20).all() and np.median(error) < 0.01


@pytest.fixture(scope="module")
def outline_segments(spark, small):
    vertices = projected(read_table(spark, small, "border_vertices"), "longitude", "latitude").toPandas()
    found = {}
    for (country, _), ring in vertices.sort_values("seq").groupby(["country", "ring_id"]):
        xy = ring[["x_m", "y_m"]].to_numpy()
        found.setdefault(country.strip().upper(), []).append(np.hstack([xy[:-1], xy[1:]]))
    return {country: np.concatenate(parts) for country, parts in found.items()}


def km_to_others(outlines, country, x, y):
    """Distance to the nearest segment of another study country."""
    s = np.concatenate([outlines[c] for c in ("ARAMESH", "BELLORIA", "CORVANDA") if c != country])
    a, d = s[:, :2], s[:, 2:] - s[:, :2]
    along = np.clip((((x, y) - a) * d).sum(axis=1) / np.maximum((d**2).sum(axis=1), 1e-9), 0, 1)
    return np.hypot(*(a + along[:, None] * d - (x, y)).T).min() / 1000


def test_border_distances_of_all_events(spark, small, outline_segments):
    events = duckdb_with_tables(small).execute(FIRST_CODINGS_SQL).fetchdf()
    events = events[events.name.isin(["ARAMESH", "BELLORIA", "CORVANDA"])]
    points = project_points(spark, small).toPandas().set_index("event_id_cnty")
    found = {r.event_id_cnty: r for r in border_distance(spark, small).collect()}
    assert len(found) == len(events)
    for e in events.itertuples():
        row, (x, y) = found[e.event_id_cnty], points.loc[e.event_id_cnty, ["x_m", "y_m"]]
        assert row.country == e.country
        assert row.dist_border_km == (None if np.isnan(x) else pytest.approx(km_to_others(outline_segments, e.name, x, y)))


def test_border_panel_from_outlines(spark, small, outline_segments):
    events = duckdb_with_tables(small).execute("""
        SELECT k.* REPLACE (coalesce(a.canonical, k.admin1, '') AS admin1) FROM (
          SELECT *, upper(trim(country)) AS name FROM conflict_events
          WHERE upper(trim(country)) IN ('ARAMESH', 'BELLORIA', 'CORVANDA')
          QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1
        ) k LEFT JOIN region_aliases a ON k.admin1 = a.variant
    """).fetchdf()
    x, y = transverse_mercator(events.longitude.to_numpy(), events.latitude.to_numpy())
    events["km"] = [np.nan if np.isnan(a + b) else km_to_others(outline_segments, c, a, b) for c, a, b in zip(events.name, x, y, strict=True)]
    km = events.groupby(["name", "admin1"]).km.mean()
    cells = events.groupby(["name", "admin1", "year"])
    counts, fatalities = cells.size(), cells.fatalities.sum()
    panel = border_panel_from_outlines(spark, small).collect()
    assert len(panel) == 26 * len(km)
    for r in panel:
        unit = r.country, r.admin1 or ""
        assert (r.events, r.fatalities, r.post2015) == (counts.get((*unit, r.year), 0), fatalities.get((*unit, r.year), 0), r.year >= 2015)
        assert r.dist_border_km == (None if np.isnan(km[unit]) else pytest.approx(km[unit], abs=1e-3))


def turns(px, py, ring):
    """Turns that the closed ring makes around the point: not 0 if the point is inside."""
    angle = np.unwrap(np.arctan2(ring[:, 1] - py, ring[:, 0] - px))
    return round((angle[-1] - angle[0]) / (2 * np.pi))


def outline_rings(vertices):
    rings = {}
    for (country, _), part in vertices.sort_values("seq").groupby(["country", "ring_id"]):
        xy = part[["x_m", "y_m"]].to_numpy()
        rings.setdefault(country.strip().upper(), []).append(np.vstack([xy, xy[:1]]))
    return rings


def test_misplaced_events_match_winding_angles(spark, small):
    rings = outline_rings(projected(read_table(spark, small, "border_vertices"), "longitude", "latitude").toPandas())
    log = projected(
        read_table(spark, small, "conflict_events").select("event_id_cnty", "row_order", "country", "longitude", "latitude"),
        "longitude", "latitude",
    ).toPandas().sort_values("row_order").drop_duplicates("event_id_cnty")
    expected = {}
    for e in log.dropna(subset=["longitude", "latitude"]).itertuples():
        own = e.country.strip().upper()
        if own not in rings:
            continue
        found = [c for c in sorted(rings) if sum(turns(e.x_m, e.y_m, r) != 0 for r in rings[c]) % 2]
        if own not in found:
            expected[e.event_id_cnty] = (own, ", ".join(found) or None, e.x_m, e.y_m)
    got = {r["event_id_cnty"]: r for r in misplaced_events(spark, small).collect()}
    assert expected and got.keys() == expected.keys()
    steps = np.linspace(0, 1, 2001)[:, None]
    for key in sorted(expected)[:40]:
        own, found, x, y = expected[key]
        assert (got[key]["country"], got[key]["located_in"]) == (own, found)
        nearest = min(
            np.hypot(*(a + steps * (b - a) - (x, y)).T).min() for r in rings[own] for a, b in zip(r[:-1], r[1:], strict=True)
        )
        assert got[key]["km_outside"] == pytest.approx(nearest / 1000, abs=0.1)


def test_open_rings_holes_and_points_that_cannot_be_judged(spark):
    corners = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    vertices = [(" Land ", 1, 3 * i, x, y) for i, (x, y) in enumerate(corners)]
    vertices += [("Land", 2, i, 1 + x / 2, 1 + y / 2) for i, (x, y) in enumerate(corners)]
    vertices += [("Isle", 3, i, 1.5 + x / 4, 1.5 + y / 4) for i, (x, y) in enumerate(corners)]
    events = [
        ("inside", 1, "LAND", 0.5, 2.0), ("hole", 1, "Land", 1.2, 2.0), ("isle", 1, "Land", 2.0, 2.0),
        ("corner", 1, "Land", 4.0, 4.0), ("far", 1, "Isle", 0.2, 9.0), ("unplaced", 1, "Land", None, 2.0),
        ("no outline", 1, "Elsewhere", 2.0, 2.0), ("recoded", 2, "Isle", 0.5, 2.0), ("recoded", 1, "Land", 0.5, 2.0),
    ]
    got = events_outside_country(
        spark.createDataFrame(events, "event_id_cnty string, row_order long, country string, longitude double, latitude double"),
        spark.createDataFrame(vertices, "country string, ring_id int, seq int, longitude double, latitude double"),
    )
    assert {r["event_id_cnty"]: r["located_in"] for r in got.collect()} == {"hole": None, "isle": "ISLE", "far": None}
