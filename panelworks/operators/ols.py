"""Pooled least squares, robust covariance, collinearity and correlation checks.

Each reduces the rows to means and centred cross-products in Spark
aggregates (two or three passes) and solves a (K + 1) x (K + 1) system.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.functions.stats import t_two_sided_p
from panelworks.operators.fixed_effects import select_regressors

INTERCEPT = "(Intercept)"


def _centered_moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    means = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means["_n"])
    mu = np.array([means[c] if means[c] is not None else 0.0 for c in cols], dtype=float)
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    row = df.agg(
        *[
            F.sum((F.col(cols[i]) - float(mu[i])) * (F.col(cols[j]) - float(mu[j]))).alias(f"_c{i}_{j}")
            for i, j in pairs
        ]
    ).first()
    c = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        c[i, j] = c[j, i] = row[f"_c{i}_{j}"] or 0.0
    return n, mu, c


def ols_hc1(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """OLS of ``y`` on an intercept and ``xs`` with HC1 errors and R-squared.

    Rows with a null in any used column are dropped.  V = n/(n-K-1)
    (X'X)^-1 (sum e^2 x x') (X'X)^-1 with X including the intercept; t test
    with n - K - 1 degrees of freedom.  A constant column, or one that the
    intercept and the columns before it reproduce, is left out of the fit: its
    row has only n, df and R-squared, and it doesn't count in K.
    """
    spark = df.sparkSession
    cols = [y, *xs]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    n, mu, c = _centered_moments(data, cols)
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()), T.StructField("statistic", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()), T.StructField("n", T.LongType()),
            T.StructField("df", T.LongType()), T.StructField("r_squared", T.DoubleType()),
        ]
    )
    terms = [INTERCEPT, *xs]
    raw = np.diag(c) + n * mu**2
    used = [x for x, kept in zip(xs, select_regressors(c[1:, 1:], raw[1:]), strict=True) if kept]
    at = [0, *(cols.index(x) for x in used)]
    mu, c = mu[at], c[np.ix_(at, at)]
    k = len(used)
    dof = n - k - 1
    if n == 0:
        return spark.createDataFrame([(t, None, None, None, None, 0, dof, None) for t in terms], schema)
    cxx = c[1:, 1:]
    cxy = c[1:, 0]
    slopes = np.linalg.pinv(cxx) @ cxy
    intercept = float(mu[0] - mu[1:] @ slopes)
    beta = np.concatenate([[intercept], slopes])
    resid = F.col(y) - F.lit(intercept)
    for j, x in enumerate(used):
        resid = resid - F.lit(float(slopes[j])) * F.col(x)
    design = [F.lit(1.0)] + [F.col(x) for x in used]
    pairs = list(itertools.combinations_with_replacement(range(k + 1), 2))
    e2 = resid * resid
    agg = data.agg(
        F.sum(e2).alias("_rss"),
        *[F.sum(e2 * design[i] * design[j]).alias(f"_m{i}_{j}") for i, j in pairs],
    ).first()
    meat = np.zeros((k + 1, k + 1))
    for i, j in pairs:
        meat[i, j] = meat[j, i] = agg[f"_m{i}_{j}"] or 0.0
    xtx = np.zeros((k + 1, k + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * mu[1:]
    xtx[1:, 1:] = cxx + n * np.outer(mu[1:], mu[1:])
    scale = 1.0 / np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
    inv = np.linalg.pinv(xtx * np.outer(scale, scale)) * np.outer(scale, scale)
    factor = n / dof if dof > 0 else math.nan
    cov = factor * inv @ meat @ inv
    tss = c[0, 0]
    r2 = 1.0 - agg["_rss"] / tss if tss > 0 else None
    r2 = None if r2 is None else float(r2)
    out = []
    for term in terms:
        if term not in (INTERCEPT, *used):
            out.append((term, None, None, None, None, n, dof, r2))
            continue
        j = [INTERCEPT, *used].index(term)
        var = float(cov[j, j])
        se = math.sqrt(var) if math.isfinite(var) and var >= 0 else None
        stat = float(beta[j]) / se if se else None
        out.append((term, float(beta[j]), se, stat, t_two_sided_p(stat, dof), n, dof, r2))
    return spark.createDataFrame(out, schema)


def variance_inflation(df: DataFrame, xs: Sequence[str], threshold: float = 10.0) -> DataFrame:
    """VIF of each column against the others (with intercept), flagged above ``threshold``.

    Rows with a null in any column are dropped.  VIF_j = 1 / (1 - R_j^2),
    the j-th diagonal of the inverse correlation matrix; null for a constant
    column or one that the others reproduce exactly.
    """
    spark = df.sparkSession
    data = df.select(*[F.col(x).cast("double").alias(x) for x in xs]).dropna()
    n, _, c = _centered_moments(data, xs)
    var = np.diag(c).copy()
    live = [j for j in range(len(xs)) if var[j] > 0]
    out = []
    for j, x in enumerate(xs):
        vif = None
        if j in live:
            others = [i for i in live if i != j]
            if others:
                s = 1.0 / np.sqrt(var[others])
                corr = c[np.ix_(others, others)] * np.outer(s, s)
                r = c[others, j] * s / math.sqrt(var[j])
                r2 = float(r @ np.linalg.pinv(corr, rcond=1e-12) @ r)
            else:
                r2 = 0.0
            if 1.0 - r2 > 1e-10:
                vif = 1.0 / (1.0 - r2)
        flag = "high (>10)" if vif is not None and vif > threshold else "ok"
        out.append((x, vif, flag))
    schema = T.StructType(
        [T.StructField("variable", T.StringType()), T.StructField("VIF", T.DoubleType()),
         T.StructField("flag", T.StringType())]
    )
    return spark.createDataFrame(out, schema)


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r and n per column pair over rows where both are non-null.

    r is null with fewer than two complete rows or when either column is
    constant over them.  Computed by one Spark aggregate.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.covar_samp(xa, xb).alias(f"c{i}"),
            F.var_samp(xa).alias(f"va{i}"),
            F.var_samp(xb).alias(f"vb{i}"),
        ]
    res = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0) & (F.col(f"n{i}") >= 2)
        r = F.when(ok, F.col(f"c{i}") / F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}")))
        rows.append(
            F.struct(F.lit(f"{a}~{b}").alias("pair"), r.alias("r"), F.col(f"n{i}").cast("bigint").alias("n"))
        )
    return res.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
