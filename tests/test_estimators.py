"""Estimators against known answers and dense dummy-variable regressions."""

import math

import numpy as np
import pandas as pd
import pytest

from panelworks.functions.stats import normal_two_sided_p, t_two_sided_p
from panelworks.operators.bootstrap import summarize_replicates
from panelworks.operators.fixed_effects import TwoWayFE
from panelworks.operators.ols import ols_hc1, pair_correlations, variance_inflation
from panelworks.operators.poisson import poisson_fe


def dense_twoway(p: pd.DataFrame, y: str, xs: list[str], unit: str, time: str, w=None):
    units = sorted(p[unit].astype(str).unique())
    times = sorted(p[time].unique())
    cols = [p[xs].to_numpy(float)]
    cols += [(p[unit].astype(str) == u).to_numpy(float)[:, None] for u in units]
    cols += [(p[time] == t).to_numpy(float)[:, None] for t in times[1:]]
    x = np.hstack(cols)
    sw = np.sqrt(np.ones(len(p)) if w is None else p[w].to_numpy(float))
    return np.linalg.lstsq(x * sw[:, None], p[y].to_numpy(float) * sw, rcond=None)[0][: len(xs)]


def test_known_small_panel(spark):
    # exposure 1..4 per unit, regressor = exposure x (period >= 2)
    ys = {"a": [1, 2, 4, 5], "b": [2, 2, 7, 9], "c": [0, 1, 6, 6], "d": [3, 5, 13, 14]}
    rows = [
        (u, t, float(ys[u][t]), float((i + 1) * (t >= 2)))
        for i, u in enumerate("abcd") for t in range(4)
    ]
    df = spark.createDataFrame(rows, "u string, t int, y double, x double")
    fe = TwoWayFE(df, "y", ["x"], "u", "t").fit()
    assert fe.single.moments[1, 1] == pytest.approx(5.0)
    scores = {r["u"]: r["_s_0"] for r in fe.unit_scores().collect()}
    assert scores == pytest.approx({"a": 0.225, "b": -0.475, "c": -0.725, "d": 0.975})
    row = fe.coefficients().collect()[0]
    assert row["estimate"] == pytest.approx(1.9)
    assert row["std_error"] ** 2 == pytest.approx(0.0701)
    assert row["std_error"] == pytest.approx(0.264764, abs=1e-6)
    assert row["statistic"] == pytest.approx(7.176201, abs=1e-6)
    assert row["df"] == 8
    assert row["p_value"] == pytest.approx(9.4628e-05, rel=1e-4)


def test_unbalanced_weighted_matches_dummies(spark):
    rng = np.random.default_rng(7)
    rows = []
    for u in range(12):
        for t in range(7):
            if rng.random() < 0.3:
                continue
            x1, x2 = rng.normal(), rng.normal() * (t > 3)
            y = 0.5 * x1 - 1.5 * x2 + 0.2 * u + 0.3 * t + rng.normal()
            rows.append(("n" if u == 5 else f"u{u}", t, y, x1, x2, float(rng.integers(1, 4))))
    # a unit key that is null must stay one unit
    rows = [(None if r[0] == "n" else r[0], *r[1:]) for r in rows]
    df = spark.createDataFrame(rows, "u string, t int, y double, x1 double, x2 double, w double")
    fe = TwoWayFE(df, "y", ["x1", "x2"], "u", "t", weight="w").fit()
    p = pd.DataFrame(rows, columns=["u", "t", "y", "x1", "x2", "w"]).fillna({"u": "<null>"})
    np.testing.assert_allclose(fe.single.beta, dense_twoway(p, "y", ["x1", "x2"], "u", "t", "w"), rtol=1e-9)


def test_within_transform_is_dummy_residual(spark):
    rng = np.random.default_rng(3)
    rows = [(f"u{u}", t, float(rng.normal()), float(rng.normal())) for u in range(6) for t in range(5)
            if not (u == 2 and t == 1)]
    df = spark.createDataFrame(rows, "u string, t int, y double, x double")
    got = TwoWayFE(df, "y", ["x"], "u", "t").fit().transformed().toPandas()
    p = pd.DataFrame(rows, columns=["u", "t", "y", "x"])
    d = np.hstack([(p.u == u).to_numpy(float)[:, None] for u in sorted(p.u.unique())]
                  + [(p.t == t).to_numpy(float)[:, None] for t in sorted(p.t.unique())[1:]])
    resid = p.x - d @ np.linalg.lstsq(d, p.x, rcond=None)[0]
    p["expected"] = resid
    merged = got.merge(p, on=["u", "t"])
    np.testing.assert_allclose(merged["x_tilde"], merged["expected"], atol=1e-10)


def test_absorbed_and_repeated_regressors_are_null(spark):
    rows = [(f"u{u}", t, float(u * t % 5), float(u), float(t > 1) * u) for u in range(5) for t in range(4)]
    df = spark.createDataFrame(rows, "u string, t int, y double, static double, x double")
    df = df.withColumn("x_again", df["x"] * 2.0)
    out = {r["term"]: r for r in TwoWayFE(df, "y", ["static", "x", "x_again"], "u", "t").fit().coefficients().collect()}
    assert out["static"]["estimate"] is None
    assert out["x"]["estimate"] is not None
    assert out["x_again"]["estimate"] is None
    assert out["x"]["df"] == 20 - 5 - 4 + 1 - 1


def test_groups_with_null_keys_and_absorbed_regressors(spark):
    rows = [(g, u, t, float((u * 7 + t * 3) % 5), float(u * t % 4 if g else u)) for g in (1, None) for u in range(6) for t in range(5)]
    df = spark.createDataFrame(rows, "g int, u int, t int, y double, x double")
    found = {r["g"]: r for r in TwoWayFE(df, "y", ["x"], "u", "t", by=["g"]).fit().coefficients().collect()}
    alone = TwoWayFE(df.filter("g = 1"), "y", ["x"], "u", "t").fit().coefficients().first()
    assert found[1]["std_error"] == pytest.approx(alone["std_error"]) and found[1]["df"] == alone["df"] == 19
    assert found[None]["estimate"] is None and (found[None]["n"], found[None]["df"]) == (30, 20)
    nothing = TwoWayFE(df.limit(0), "y", ["x"], "u", "t", by=["g"], periods=[1, 2]).fit()
    assert nothing.coefficients().collect() == []


def test_grouped_fit_equals_separate_fits(spark):
    rng = np.random.default_rng(11)
    rows = [(g, f"u{u}", t, float(rng.normal()), float(rng.normal())) for g in ("A", "B") for u in range(4) for t in range(5)]
    df = spark.createDataFrame(rows, "g string, u string, t int, y double, x double")
    grouped = {r["g"]: r for r in TwoWayFE(df, "y", ["x"], "u", "t", by=["g"]).fit().coefficients().collect()}
    for g in ("A", "B"):
        alone = TwoWayFE(df.filter(df.g == g), "y", ["x"], "u", "t").fit().coefficients().collect()[0]
        assert grouped[g]["estimate"] == pytest.approx(alone["estimate"], rel=1e-10)
        assert grouped[g]["std_error"] == pytest.approx(alone["std_error"], rel=1e-8)


def test_p_values():
    assert t_two_sided_p(2.306004135, 8) == pytest.approx(0.05, abs=1e-9)
    assert normal_two_sided_p(1.959963985) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_bootstrap_summary_quantiles(spark):
    df = spark.createDataFrame([(i, "x", float(i)) for i in range(1, 11)], "replicate int, term string, estimate double")
    row = summarize_replicates(df).collect()[0]
    assert row["ci_low"] == pytest.approx(1.225)
    assert row["ci_high"] == pytest.approx(9.775)
    assert row["valid"] == 10
    assert row["share_le_0"] == 0.0 and row["p_two_sided"] == 0.0


def test_pooled_ols_hc1_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 2)) * [1.0, 100.0]
    y = 3 + x @ [2.0, 0.01] + rng.normal(size=30)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    got = ols_hc1(df, "y", ["a", "b"]).toPandas()
    xd = np.column_stack([np.ones(30), x])
    beta = np.linalg.solve(xd.T @ xd, xd.T @ y)
    e = y - xd @ beta
    inv = np.linalg.inv(xd.T @ xd)
    cov = 30 / 27 * inv @ (xd.T * e**2) @ xd @ inv
    np.testing.assert_allclose(got["estimate"], beta, rtol=1e-9)
    np.testing.assert_allclose(got["std_error"], np.sqrt(np.diag(cov)), rtol=1e-8)
    assert got["r_squared"][0] == pytest.approx(1 - e @ e / ((y - y.mean()) @ (y - y.mean())))
    assert list(got["term"]) == ["(Intercept)", "a", "b"]


def test_pooled_ols_leaves_out_later_collinear_columns(spark):
    rng = np.random.default_rng(8)
    p = pd.DataFrame(rng.normal(size=(40, 3)), columns=["y", "a", "b"])
    p["sum"], p["constant"] = 3 * p.a - p.b + 7, 5.0
    df = spark.createDataFrame(p)
    found = {r.term: r for r in ols_hc1(df, "y", ["constant", "a", "b", "sum"]).collect()}
    alone = {r.term: r for r in ols_hc1(df, "y", ["a", "b"]).collect()}
    for term in ("constant", "sum"):
        assert found[term].estimate is None and found[term].std_error is None and found[term].p_value is None
    for term, row in alone.items():
        assert tuple(found[term][1:]) == pytest.approx(tuple(row[1:]))


def test_vif_and_correlations(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(size=40)
    b = a + rng.normal(size=40) * 0.5
    c = rng.normal(size=40)
    rows = [(float(p), float(q), float(r), 1.0) for p, q, r in zip(a, b, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    vif = {r["variable"]: r for r in variance_inflation(df, ["a", "b", "c", "k"]).collect()}
    inv = np.linalg.inv(np.corrcoef(np.vstack([a, b, c])))
    assert vif["a"]["VIF"] == pytest.approx(inv[0, 0], rel=1e-8)
    assert vif["k"]["VIF"] is None
    cors = {r["pair"]: r for r in pair_correlations(df, [("a", "b"), ("b", "a"), ("a", "k")]).collect()}
    assert cors["a~b"]["r"] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert cors["b~a"]["r"] == pytest.approx(cors["a~b"]["r"])
    assert cors["a~k"]["r"] is None and cors["a~k"]["n"] == 40


def dense_design(p: pd.DataFrame, xs: list[str], unit: str, time: str) -> np.ndarray:
    units = sorted(p[unit].unique())
    times = sorted(p[time].unique())
    return np.hstack([p[xs].to_numpy(float)]
                     + [(p[unit] == u).to_numpy(float)[:, None] for u in units]
                     + [(p[time] == t).to_numpy(float)[:, None] for t in times[1:]])


def dense_cluster_cov(x, resid_w, groups, weights):
    """Sandwich (X'WX)^-1 (sum_g s_g s_g') (X'WX)^-1 with s_g = sum of x * resid_w over g."""
    bread = np.linalg.pinv(x.T @ (x * weights[:, None]))
    meat = np.zeros_like(bread)
    for g in np.unique(groups):
        sg = (x[groups == g] * resid_w[groups == g][:, None]).sum(axis=0)
        meat += np.outer(sg, sg)
    return bread @ meat @ bread


def test_clustered_errors_unbalanced_match_dense_sandwich(spark):
    rng = np.random.default_rng(21)
    rows = [(f"u{u}", t, float(rng.normal() + 0.1 * u), float(rng.normal()), float(rng.normal() * (t > 2)))
            for u in range(9) for t in range(6) if rng.random() > 0.2]
    df = spark.createDataFrame(rows, "u string, t int, y double, x1 double, x2 double")
    got = TwoWayFE(df, "y", ["x1", "x2"], "u", "t").fit().coefficients().toPandas()
    p = pd.DataFrame(rows, columns=["u", "t", "y", "x1", "x2"])
    x = dense_design(p, ["x1", "x2"], "u", "t")
    beta = np.linalg.lstsq(x, p.y.to_numpy(), rcond=None)[0]
    e = p.y.to_numpy() - x @ beta
    cov = dense_cluster_cov(x, e, p.u.to_numpy(), np.ones(len(p)))
    np.testing.assert_allclose(got["std_error"], np.sqrt(np.diag(cov))[:2], rtol=1e-8)
    assert got["df"][0] == len(p) - p.u.nunique() - p.t.nunique() + 1 - 2


def dense_poisson(p: pd.DataFrame, y: str, xs: list[str], unit: str, time: str):
    x = dense_design(p, xs, unit, time)
    yv = p[y].to_numpy(float)
    b = np.zeros(x.shape[1])
    b[len(xs)] = math.log(yv.mean() + 0.1)
    for _ in range(200):
        mu = np.exp(x @ b)
        step = np.linalg.lstsq(x * np.sqrt(mu)[:, None], (yv - mu) / np.sqrt(mu), rcond=None)[0]
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_poisson_matches_dummy_fit_with_zero_period(spark):
    rng = np.random.default_rng(2)
    rows = []
    for u in range(8):
        e = rng.normal()
        for t in range(6):
            x1 = rng.normal()
            x2 = float(t >= 3) * (u + 1) / 4
            lam = math.exp(0.5 + 0.3 * x1 + 0.4 * x2 + 0.2 * e + 0.1 * t)
            y = 0 if t == 0 else int(rng.poisson(lam))
            rows.append((f"u{u}", t, y, x1, x2))
    df = spark.createDataFrame(rows, "u string, t int, y long, x1 double, x2 double")
    got = poisson_fe(df, "y", ["x1", "x2"], "u", "t").toPandas()
    p = pd.DataFrame(rows, columns=["u", "t", "y", "x1", "x2"])
    fitted = p[p.t != 0].reset_index(drop=True)
    b = dense_poisson(fitted, "y", ["x1", "x2"], "u", "t")
    np.testing.assert_allclose(got["estimate"], b[:2], rtol=1e-6)
    assert (got["n"] == len(rows)).all()
    assert got["df"].isna().all()
    x = dense_design(fitted, ["x1", "x2"], "u", "t")
    mu = np.exp(x @ b)
    n, g, t = len(p), p.u.nunique(), p.t.nunique()
    k = 2 + g + t - 1
    cov = g / (g - 1) * (n - 1) / (n - k) * dense_cluster_cov(
        x, fitted.y.to_numpy() - mu, fitted.u.to_numpy(), mu
    )
    np.testing.assert_allclose(got["std_error"], np.sqrt(np.diag(cov))[:2], rtol=1e-5)


def test_bootstrap_weights_match_physical_resamples(spark):
    """A unit drawn k times counts as k separate units with their own effects."""
    from panelworks.operators.bootstrap import bootstrap_fits

    rng = np.random.default_rng(11)
    units = [f"r{i}" for i in range(6)]
    rows = []
    for i, u in enumerate(units):
        a, b = rng.normal(size=2)
        for t in range(5):
            post = float(t >= 3)
            rows.append((u, t, 0.4 * a * post - 0.8 * b * post + 0.1 * i + 0.2 * t + rng.normal(),
                         a * post, b * post))
    panel_pd = pd.DataFrame(rows, columns=["region", "year", "y", "a", "b"])
    panel = spark.createDataFrame(panel_pd)
    picks = {1: [0, 0, 1, 2, 3, 5], 2: [4, 4, 4, 1, 2, 0], 3: [5, 3, 2, 2, 1, 1]}
    draws = spark.createDataFrame(
        [(rep, d + 1, units[u]) for rep, us in picks.items() for d, u in enumerate(us)],
        "replicate int, draw int, region string",
    )
    got = bootstrap_fits(panel, draws, "y", ["a", "b"], "region", "year", ["a", "b"]).toPandas()
    for rep, us in picks.items():
        copies = pd.concat(
            [panel_pd[panel_pd.region == units[u]].assign(region=f"copy{d}") for d, u in enumerate(us)]
        )
        expected = dense_twoway(copies, "y", ["a", "b"], "region", "year")
        actual = got[got.replicate == rep].set_index("term").loc[["a", "b"], "estimate"].to_numpy()
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_cluster_scores_rebuild_model_a_errors(spark, small):
    """Per-region scores from a dense dummy regression, and the errors they imply."""
    from panelworks.plans import models

    p = models.model_panel(spark, small).toPandas().dropna(subset=["log_events", *models.MODEL_A])
    p["region"] = p["region"].fillna("<null>")
    dummies = np.hstack(
        [pd.get_dummies(p["region"]).to_numpy(float), pd.get_dummies(p["year"]).to_numpy(float)[:, 1:]]
    )

    def residual(v):
        return v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]

    xt = np.column_stack([residual(p[x].to_numpy(float)) for x in models.MODEL_A])
    yt = residual(p["log_events"].to_numpy(float))
    beta = np.linalg.lstsq(xt, yt, rcond=None)[0]
    e = yt - xt @ beta
    dense = pd.DataFrame(xt * e[:, None], columns=models.MODEL_A).groupby(p["region"].to_numpy()).sum()

    scores = models.cluster_scores(spark, small).toPandas()
    scores["region"] = scores["region"].fillna("<null>")
    table = scores.pivot(index="region", columns="term", values="score")[models.MODEL_A]
    np.testing.assert_allclose(table.loc[dense.index].to_numpy(), dense.to_numpy(), rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(table.sum().to_numpy(), 0.0, atol=1e-8)

    bread = np.linalg.inv(xt.T @ xt)
    s = table.to_numpy()
    se = np.sqrt(np.diag(bread @ (s.T @ s) @ bread))
    fitted = models.twoway_fe_baseline(spark, small).toPandas().set_index("term")
    np.testing.assert_allclose(fitted.loc[models.MODEL_A, "std_error"].to_numpy(), se, rtol=1e-7)
    np.testing.assert_allclose(fitted.loc[models.MODEL_A, "estimate"].to_numpy(), beta, rtol=1e-7)


def test_p_value_text_format():
    from panelworks.plans.models import _format_p

    assert [_format_p(v) for v in (None, 0.00009, 0.0001, 0.12, 0.123456, 1.0)] == [
        None, "<0.0001", "0.0001", "0.1200", "0.1235", "1.0000"
    ]


def test_grouped_bootstrap_equals_separate_bootstraps(spark):
    from panelworks.operators.bootstrap import bootstrap_fits

    rng = np.random.default_rng(5)
    rows = []
    for i in range(7):
        site = float(rng.integers(0, 20))
        for t in range(2000, 2010):
            for brk in (2003, 2006):
                rows.append((brk, f"r{i}", t, rng.normal() + 0.05 * site * (t >= 2005),
                             site * (t >= brk)))
    panel = spark.createDataFrame(rows, "brk int, region string, year int, y double, x double")
    draws = spark.createDataFrame(
        [(rep, d + 1, f"r{int(u)}") for rep in range(1, 6) for d, u in enumerate(rng.integers(0, 7, 7))],
        "replicate int, draw int, region string",
    )
    grouped = bootstrap_fits(panel, draws, "y", ["x"], "region", "year", ["x"], by=["brk"]).toPandas()
    for brk in (2003, 2006):
        alone = bootstrap_fits(
            panel.filter(f"brk = {brk}"), draws, "y", ["x"], "region", "year", ["x"]
        ).toPandas().sort_values("replicate")
        mine = grouped[grouped.brk == brk].sort_values("replicate")
        assert list(mine.replicate) == list(alone.replicate)
        np.testing.assert_allclose(mine.estimate.to_numpy(), alone.estimate.to_numpy(), rtol=1e-10)
