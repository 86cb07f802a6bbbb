"""The study's own fits against dense regressions on panels that DuckDB builds from the input tables."""

import numpy as np
import pandas as pd
import pytest

from panelworks.plans import border_panel, charts, models, region_panel, robustness
from tests.helpers import duckdb_with_tables


@pytest.fixture(scope="module")
def panel(small):
    found = duckdb_with_tables(small).execute(region_panel.REGION_PANEL_SQL).fetchdf()
    found["log_events"], found["log_fatalities"] = np.log1p(found.events), np.log1p(found.fatalities)
    after = found.year >= 2015
    sources = {
        "cropl_mean_post": "cropl_mean", "nbr_site_post": "nbr_site", "hdi_2017_post": "hdi_2017",
        "density_post": "density_hab_km2", "unemp_post": "taux_chomage", "light_post": "light_mean",
    }
    return found.assign(**{name: found[source].astype(float) * after for name, source in sources.items()})


def dense_fit(rows, y, xs, unit):
    """Slopes and errors clustered by unit of a regression with a dummy for every unit and year."""
    rows = rows.dropna(subset=[y, *xs])
    units = rows[unit].fillna("(none)")
    dummies = pd.get_dummies(pd.DataFrame({"u": units, "t": rows.year.astype(str)}), dtype=float).to_numpy()
    values = rows[[y, *xs]].to_numpy(float)
    values -= dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]
    x = values[:, 1:]
    slopes = np.linalg.lstsq(x, values[:, 0], rcond=None)[0]
    scores = pd.DataFrame(x * (values[:, 0] - x @ slopes)[:, None]).groupby(units.to_numpy()).sum().to_numpy()
    bread = np.linalg.inv(x.T @ x)
    return slopes, np.sqrt(np.diag(bread @ scores.T @ scores @ bread)), len(rows)


MODEL_A = ["cropl_mean_post", "nbr_site_post", "hdi_2017_post"]


@pytest.mark.parametrize(
    ("job", "y", "more", "without_top"),
    [
        (models.twoway_fe_baseline, "log_events", [], False),
        (models.twoway_fe_full_controls, "log_events", ["density_post", "unemp_post", "light_post"], False),
        (models.twoway_fe_without_top_region, "log_events", [], True),
        (models.twoway_fe_fatalities, "log_fatalities", [], False),
    ],
)
def test_region_models(spark, small, panel, job, y, more, without_top):
    if without_top:
        panel = panel[panel.region != panel.groupby("region").events.sum().idxmax()]
    slopes, errors, n = dense_fit(panel, y, MODEL_A + more, "region")
    found = job(spark, small).toPandas().set_index("term").loc[MODEL_A + more]
    assert found.estimate.to_numpy(float) == pytest.approx(slopes, rel=1e-6)
    assert found.std_error.to_numpy(float) == pytest.approx(errors, rel=1e-6)
    assert set(found.n) == {n}


def test_break_effect(spark, small, panel):
    slopes, errors, n = dense_fit(panel, "log_events", ["nbr_site_post"], "region")
    (found,) = models.break_effect(spark, small).collect()
    assert (found["term"], found["n"]) == ("gold_post", n)
    assert [found["estimate"], found["std_error"]] == pytest.approx([slopes[0], errors[0]], rel=1e-6)


def test_model_without_zero_cells(spark, small, panel):
    slopes, errors, n = dense_fit(panel[panel.events > 0], "log_events", MODEL_A, "region")
    found = models.unbalanced_twoway_fe(spark, small).toPandas().set_index("term").loc[MODEL_A]
    assert found.estimate.to_numpy(float) == pytest.approx(slopes, rel=1e-6)
    assert found.std_error.to_numpy(float) == pytest.approx(errors, rel=1e-6)
    assert set(found.n) == {n}


def test_within_transform(spark, small, panel):
    """On a complete grid, the effects go with the means of regions and years."""
    columns = ["log_events", *MODEL_A]
    rows = panel.dropna(subset=columns).set_index(["region", "year"])[columns].astype(float).sort_index()
    means = rows.groupby(level="region").transform("mean") + rows.groupby(level="year").transform("mean")
    expected = rows - means + rows.mean()
    found = models.within_transform(spark, small).toPandas().set_index(["region", "year"]).sort_index()
    assert list(found.index) == list(expected.index)
    assert found[["y_tilde", *(f"{x}_tilde" for x in MODEL_A)]].to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-7, abs=1e-8
    )


@pytest.fixture(scope="module")
def regions(panel):
    static = ["light_mean", "cropl_mean", "taux_chomage", "nbr_site"]
    by_region = panel.groupby("region", dropna=False)
    return by_region[static].first().astype(float).assign(total_events=by_region.events.sum().astype(float))


def test_pooled_regression(spark, small, regions):
    rows = regions.dropna()
    names = ["light_mean", "cropl_mean", "taux_chomage", "nbr_site"]
    x, y = np.column_stack([np.ones(len(rows)), rows[names]]), rows.total_events.to_numpy()
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ slopes
    bread = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(bread @ (x.T * left**2) @ x @ bread) * len(rows) / (len(rows) - 5))
    found = models.pooled_ols_cross_section(spark, small).toPandas().set_index("term").loc[["(Intercept)", *names]]
    assert found.estimate.to_numpy() == pytest.approx(slopes, rel=1e-6)
    assert found.std_error.to_numpy() == pytest.approx(errors, rel=1e-6)
    assert found.r_squared.to_numpy() == pytest.approx(1 - left.var() / y.var(), rel=1e-8)
    assert set(found.n) == {len(rows)} and set(found.df) == {len(rows) - 5}


def test_correlations(spark, small, regions):
    found = models.correlations(spark, small).toPandas().set_index("pair")
    assert set(found.index) == {"cropl_mean~nbr_site", "cropl_mean~total_events", "nbr_site~total_events"}
    for pair, row in found.iterrows():
        both = regions[pair.split("~")].dropna()
        assert row.n == len(both) and row.r == pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-8)


def test_variance_inflation(spark, small, panel):
    names = [*MODEL_A, "density_post", "unemp_post", "light_post"]
    rows = panel[names].dropna().astype(float)
    found = models.vif_pooled(spark, small).toPandas().set_index("variable").loc[names]
    for name in names:
        others = np.column_stack([np.ones(len(rows)), rows.drop(columns=name)])
        left = rows[name] - others @ np.linalg.lstsq(others, rows[name], rcond=None)[0]
        expected = rows[name].var() / left.var()
        assert found.VIF[name] == pytest.approx(expected, rel=1e-6)
        assert found.flag[name] == ("high (>10)" if expected > 10 else "ok")


def test_bootstrap_and_its_summary(spark, small, panel):
    """Some replicates against regressions on copied regions; the summary against sorted estimates."""
    fits = robustness.cluster_bootstrap(spark, small).toPandas()
    drawn = duckdb_with_tables(small).execute(robustness.CLUSTER_RESAMPLE_SQL).fetchdf()
    tables = fits.pivot(index="replicate", columns="term", values="estimate")
    for replicate in tables.dropna().index[:5]:
        picks = drawn[drawn.replicate == replicate].region
        copies = pd.concat([
            panel[panel.region.isna() if pd.isna(r) else panel.region == r].assign(region=f"copy {i}")
            for i, r in enumerate(picks)
        ])
        slopes = dense_fit(copies, "log_events", MODEL_A, "region")[0]
        assert tables.loc[replicate, MODEL_A].to_numpy() == pytest.approx(slopes, rel=1e-5)
    summary = robustness.bootstrap_summary(spark, small).toPandas().set_index("term")
    assert set(summary.index) == set(fits.term)
    for term, values in fits.groupby("term").estimate:
        shares = (values <= 0).mean(), (values >= 0).mean()
        expected = [len(values), values.mean(), *np.quantile(values, [0.025, 0.975]), *shares, 2 * min(shares)]
        columns = ["valid", "mean", "ci_low", "ci_high", "share_le_0", "share_ge_0", "p_two_sided"]
        assert summary.loc[term, columns].to_numpy(float) == pytest.approx(expected, rel=1e-8)


def test_model_summary(spark, small):
    jobs = {
        "A": models.twoway_fe_baseline, "B": models.twoway_fe_full_controls, "C": models.twoway_fe_without_top_region,
        "D": models.twoway_fe_fatalities, "E": models.poisson_fe,
    }
    found = models.model_battery(spark, small).toPandas().set_index("model")
    assert list(found.index) == list(jobs)
    for model, job in jobs.items():
        fit, row = job(spark, small).toPandas().set_index("term"), found.loc[model]
        assert [row.gold_post_coef, row.hdi_post_coef, row.cropland_post_p, row.hdi_post_p] == pytest.approx(
            [fit.estimate["nbr_site_post"], fit.estimate["hdi_2017_post"], fit.p_value["cropl_mean_post"],
             fit.p_value["hdi_2017_post"]], rel=1e-8
        )
        p = fit.p_value["nbr_site_post"]
        assert row.gold_post_p == ("<0.0001" if p < 0.0001 else f"{p:.4f}") and row.n == fit.n.iloc[0]


def test_placebo_breaks(spark, small, panel):
    before = panel[panel.year < 2015]
    found = models.placebo_breaks(spark, small).toPandas()
    breaks = found[next(c for c in found.columns if "break" in c)]
    slope = next(c for c in found.columns if c in ("estimate", "coefficient"))
    assert sorted(breaks) == [2005, 2008, 2010, 2012]
    for fake, value in zip(breaks, found[slope], strict=True):
        rows = before.assign(x=before.nbr_site.astype(float) * (before.year >= fake))
        assert value == pytest.approx(dense_fit(rows, "log_events", ["x"], "region")[0][0], rel=1e-6)


def test_border_effects(spark, small):
    panel = duckdb_with_tables(small).execute(border_panel.BORDER_PANEL_SQL).fetchdf()
    panel["log_events"] = np.log1p(panel.events)
    panel["x"] = panel.dist_border_km * panel.post2015
    found = border_panel.border_effect_by_country(spark, small).toPandas().set_index("country")
    assert set(found.index) == set(panel.country)
    for country, rows in panel.groupby("country"):
        slopes, errors, n = dense_fit(rows, "log_events", ["x"], "admin1")
        assert found.coefficient[country] == pytest.approx(slopes[0], rel=1e-6)
        assert found.std_error[country] == pytest.approx(errors[0], rel=1e-6) and found.n[country] == n


def test_gold_effect_by_year(spark, small, panel):
    """A year's effect is the slope over regions of the change since the last year before the break."""
    wide = panel.dropna(subset=["nbr_site"]).pivot(index="region", columns="year", values="log_events")
    sites = panel.groupby("region").nbr_site.first().loc[wide.index].astype(float)
    found = models.gold_effect_by_year(spark, small).toPandas().set_index("year")
    assert sorted(found.index) == [y for y in range(2000, 2026) if y != 2014]
    for year, estimate in found.estimate.items():
        assert estimate == pytest.approx(np.polyfit(sites, wide[year] - wide[2014], 1)[0], rel=1e-6, abs=1e-10)
    rows = panel.dropna(subset=["nbr_site"])
    terms = {f"x{y}": rows.nbr_site.astype(float) * (rows.year == y) for y in sorted(found.index)}
    _, errors, n = dense_fit(rows.assign(**terms), "log_events", list(terms), "region")
    assert found.sort_index().std_error.to_numpy(float) == pytest.approx(errors, rel=1e-6)
    assert set(found.n) == {n}


def test_poisson_model(spark, small, panel):
    """At the fitted slopes, the exposures explain nothing that is left of the counts; errors are the dense sandwich."""
    table = models.poisson_fe(spark, small).toPandas().set_index("term").loc[MODEL_A]
    found = table.estimate
    rows = panel.dropna(subset=MODEL_A)
    x, y = rows[MODEL_A].to_numpy(float), rows.events.to_numpy(float)
    mean = np.exp(x @ found[MODEL_A].to_numpy(float))
    for _ in range(2000):
        for keys in (rows.region.fillna("(none)"), rows.year):
            sums = pd.DataFrame({"y": y, "m": mean}).groupby(keys.to_numpy()).transform("sum")
            mean = mean * (sums.y / sums.m).to_numpy()
    assert (x * (y - mean)[:, None]).sum(axis=0) == pytest.approx(np.zeros(3), abs=1e-5 * (x.T @ y).max())
    units = rows.region.fillna("(none)")
    dummies = pd.get_dummies(pd.DataFrame({"u": units, "t": rows.year.astype(str)}), dtype=float).to_numpy()
    root = np.sqrt(mean)[:, None]
    x = x - dummies @ np.linalg.lstsq(dummies * root, x * root, rcond=None)[0]
    bread = np.linalg.inv(x.T @ (x * mean[:, None]))
    scores = pd.DataFrame(x * (y - mean)[:, None]).groupby(units.to_numpy()).sum().to_numpy()
    g, t, n = units.nunique(), rows.year.nunique(), len(rows)
    factor = g / (g - 1) * (n - 1) / (n - (3 + g + t - 1))
    errors = np.sqrt(factor * np.diag(bread @ scores.T @ scores @ bread))
    assert table.std_error.to_numpy(float) == pytest.approx(errors, rel=1e-4) and set(table.n) == {n}


def test_chart_data(spark, small, panel):
    found = charts.chart_data(spark, small).toPandas().sort_values(["chart", "position"])
    parts = {name: rows for name, rows in found.groupby("chart")}
    assert set(parts) == {"time_trend", "pre_post", "disorder_type", "gold_tercile", "border_effect"}
    assert all(list(rows.position) == list(range(1, len(rows) + 1)) for rows in parts.values())
    assert list(parts["time_trend"].category) == [str(y) for y in range(2000, 2026)]
    assert list(parts["time_trend"].value) == list(panel.groupby("year").events.sum())
    assert list(parts["pre_post"].category) == ["2015 onward", "Before 2015"]
    assert list(zip(parts["gold_tercile"].category, parts["gold_tercile"].series)) == [
        (t, p) for t in ("Low", "Medium", "High") for p in ("Before 2015", "2015 onward")
    ]
    order = [c for c in charts.DISORDER_ORDER if c in set(parts["disorder_type"].category)]
    assert list(parts["disorder_type"].category)[: len(order)] == order
    assert parts["border_effect"].label.str.fullmatch(r"p(=0\.\d{4}|=1\.0000|<0\.0001)").all()
