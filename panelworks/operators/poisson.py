"""Poisson pseudo-maximum likelihood with unit and period effects.

Given the slopes and the period effects, the best unit effect has a closed
form: exp(a_i) = sum(y) / sum(exp(x b + g_t)) over the unit's rows.  What is
left is a smooth problem in K slopes and T period effects, solved by Newton
steps.  The rows are gathered once, one array row per unit; each step then is
a single aggregation over these, which sums the deviance, its gradient and
its curvature within the partitions.  Only those sums, of (K + T)^2 numbers,
reach the Spark driver, and nothing is stored between steps.

Units or periods whose outcome is zero throughout would need an effect of
minus infinity; they do not move the slopes and are left out of the fit, but
still count in n, G and T of the covariance correction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.functions.stats import normal_two_sided_p
from panelworks.operators.fixed_effects import COEF_FIELDS, _pinv_psd, select_regressors, solve_kept
from panelworks.session import scratch_root


def _sums_at(point: np.ndarray, k: int, periods: int):
    """Sums over units at ``point`` (slopes, then period effects).

    Each batch gives one array: the deviance, the raw sums of squares of the
    regressors, the gradient, the curvature, and the outer products of the
    units' gradients.
    """
    size = k + periods

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["y"].map(len).to_numpy()
            units = len(length)
            unit = np.repeat(np.arange(units), length)
            y = np.concatenate(batch["y"].to_numpy())
            t = np.concatenate(batch["t"].to_numpy())
            x = np.concatenate(batch["x"].to_numpy()).reshape(len(y), k)
            eta = x @ point[:k] + point[k + t]
            top = np.full(units, -np.inf)
            np.maximum.at(top, unit, eta)  # keeps exp() in range
            mu = np.exp(eta - top[unit])
            mu *= (np.bincount(unit, y, units) / np.bincount(unit, mu, units))[unit]
            positive = y > 0
            deviance = 2.0 * np.sum(y[positive] * np.log(y[positive] / mu[positive]))

            def per_unit(v: np.ndarray) -> np.ndarray:
                """Sums of v times (regressors, period dummies) by unit."""
                slopes = [np.bincount(unit, v * x[:, j], units) for j in range(k)]
                dummies = np.bincount(unit * periods + t, v, units * periods).reshape(units, periods)
                return np.column_stack([*slopes, dummies])

            means, gradients = per_unit(mu), per_unit(y - mu)
            curvature = np.zeros((size, size))
            curvature[:k, :k] = x.T @ (mu[:, None] * x)
            for j in range(k):
                curvature[j, k:] = curvature[k:, j] = np.bincount(t, mu * x[:, j], periods)
            curvature[range(k, size), range(k, size)] = np.bincount(t, mu, periods)
            raw = np.diag(curvature)[:k].copy()
            totals = np.bincount(unit, y, units)
            curvature -= means.T @ (means / totals[:, None])
            sums = [[deviance], raw, gradients.sum(axis=0), curvature.ravel(), (gradients.T @ gradients).ravel()]
            yield pd.DataFrame({"sums": [np.concatenate(sums)]})

    return run


class _Step:
    """The sums at one point, with the period effects eliminated."""

    def __init__(self, sums: np.ndarray, k: int, periods: int):
        size = k + periods
        self.deviance = float(sums[0])
        self.raw = sums[1 : 1 + k]
        gradient = sums[1 + k : 1 + k + size]
        curvature, outer = sums[1 + k + size :].reshape(2, size, size)
        self.inverse = _pinv_psd(curvature[k:, k:])
        self.cross = curvature[k:, :k]
        self.projection = self.inverse @ self.cross
        self.period_gradient = gradient[k:]
        self.gradient = gradient[:k] - self.projection.T @ gradient[k:]
        self.curvature = curvature[:k, :k] - self.cross.T @ self.projection
        take = np.vstack([np.eye(k), -self.projection])
        self.meat = take.T @ outer @ take

    def solve(self, kept: list[bool]) -> tuple[np.ndarray, np.ndarray | None]:
        """Newton move of all parameters (0 for dropped regressors), and the slopes' inverse curvature."""
        k = len(kept)
        moments = np.zeros((k + 1, k + 1))
        moments[1:, 1:], moments[1:, 0], moments[0, 1:] = self.curvature, self.gradient, self.gradient
        slopes, bread = solve_kept(moments, kept)
        slopes = np.nan_to_num(slopes)
        return np.concatenate([slopes, self.inverse @ (self.period_gradient - self.cross @ slopes)]), bread


def poisson_fe(
    data: DataFrame,
    y: str,
    xs: Sequence[str],
    unit: str,
    time: str,
    tol: float = 1e-8,
    max_iter: int = 100,
) -> DataFrame:
    """Coefficient table of a Poisson fit with unit and period effects.

    V = c H^-1 (sum over units of s s') H^-1 with H the weighted two-way
    demeaned moments at the final mean, s the per-unit sum of those
    regressors times (y - mu) and c = G/(G-1) (n-1)/(n-k), k = K + G + T - 1.
    Statistics are tested against the standard normal; df is null.  A fit
    that does not reach a relative deviance change below ``tol`` in
    ``max_iter`` steps raises an error.  Without a positive outcome, all but
    the terms and n is null.
    """
    spark = data.sparkSession
    scratch_root(spark)
    schema = T.StructType(COEF_FIELDS)
    rows = data.select(
        F.col(unit).alias("unit"), F.col(time).alias("time"), F.col(y).cast("double").alias("y"),
        F.array(*[F.col(x).cast("double") for x in xs]).alias("x"),
    ).where(F.col("y").isNotNull() & F.col("time").isNotNull() & ~F.exists("x", lambda v: v.isNull()))
    totals = rows.groupBy("time").agg(F.count("*").alias("n"), F.sum("y").alias("y")).collect()
    n, t = sum(r["n"] for r in totals), len(totals)
    g = rows.select("unit").distinct().count()
    # Removing units without an outcome never changes the totals of periods, nor the other way round.
    live = sorted((r["time"], r["y"]) for r in totals if r["y"] > 0)
    if not live:
        return spark.createDataFrame([(x, None, None, None, None, n, None) for x in xs], schema)
    place = F.array_position(F.array(*[F.lit(p) for p, _ in live]), F.col("time")) - 1
    units = (
        rows.withColumn("t", place.cast("int"))
        .where("t >= 0")
        .groupBy("unit")
        .agg(F.sum("y").alias("total"), F.collect_list(F.struct("y", "t", "x")).alias("r"))
        .where("total > 0")
        .select("r.y", "r.t", F.flatten("r.x").alias("x"))
        .checkpoint()
    )
    k, periods = len(xs), len(live)

    def at(point: np.ndarray) -> _Step:
        sums = units.mapInPandas(_sums_at(point, k, periods), "sums array<double>")
        total = sums.agg(Summarizer.sum(array_to_vector("sums")).alias("s")).first()["s"]
        return _Step(np.asarray(total.toArray()), k, periods)

    point = np.concatenate([np.zeros(k), np.log([total for _, total in live])])
    step = at(point)
    kept = select_regressors(step.curvature, step.raw)
    move, bread = step.solve(kept)
    for _ in range(max_iter):
        after = at(point + move)
        change = after.deviance - step.deviance
        small = abs(change) < tol * (abs(after.deviance) + 0.1)
        if not small and not change < 0:  # too far: the deviance must fall
            move = move / 2
            continue
        point, step = point + move, after
        move, bread = step.solve(kept)
        if small:
            break
    else:
        raise RuntimeError(f"the Poisson fit did not converge in {max_iter} rounds")

    idx = [j for j in range(k) if kept[j]]
    dof = n - (len(idx) + g + t - 1)
    corr = g / (g - 1) * (n - 1) / dof if g > 1 and dof > 0 else math.nan
    cov = None if bread is None else corr * (bread @ step.meat[np.ix_(idx, idx)] @ bread)
    out = []
    for j, term in enumerate(xs):
        if j not in idx:
            out.append((term, None, None, None, None, n, None))
            continue
        est, var = float(point[j]), float(cov[idx.index(j), idx.index(j)])
        se = math.sqrt(var) if var >= 0 and math.isfinite(var) else None
        stat = est / se if se else None
        out.append((term, est, se, stat, normal_two_sided_p(stat), n, None))
    return spark.createDataFrame(out, schema)
