"""Two-way fixed-effects least squares with unit-clustered covariance.

The estimator works on any panel: balanced or not, with repeated keys, with
row weights (frequency weights for the bootstrap, working weights for
Poisson), and with optional ``by`` columns that fit one independent model per
group (placebo breaks, countries, bootstrap replicates) in the same Spark
jobs.

Method.  Unit effects are absorbed by subtracting weighted unit means
(a window over the unit, whose rows are bounded by the number of periods).
Period effects are explicit dummies; their unit-demeaned moments are

    H_DD = diag(n_t) - sum_i w_i w_i' / W_i,   H_vD[:, t] = sum_{rows at t} w (v - m_i(v)),

with w_i unit i's weight per period and W_i its total.  Spark reduces the
data to these moment matrices (size (K + 1 + T)^2 per group) in three
aggregations; a small solve then eliminates the period block (Schur complement)
and obtains the two-way demeaned moments, the slopes and the projection
``pi`` of every column on the period dummies.  Any row's two-way demeaned
value is then

    v~ = (v - m_i(v)) - (pi_v[t] - weighted unit mean of pi_v[t]),

which a second pass uses for residuals and per-unit scores.  The result
equals least squares with one dummy per unit and per period, whatever the
balance of the panel, because the period block is solved exactly (with a
pseudo-inverse, so disconnected or empty periods are handled too).

A single model is solved on the driver, which receives its moment matrix of
(K + 1 + T)^2 numbers.  Grouped models and the fits of a bootstrap are solved
on the executors, so their number is not bounded by the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.functions import stats
from panelworks.operators.joins import join_null_safe
from panelworks.session import scratch_root

# Many small fits are solved inside tasks; pickled by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(stats)

# Largest number of distinct periods; the period block is T x T per group.
MAX_PERIODS = 2000
# A regressor whose variation left after removing both effects is below this
# share of its raw sum of squares is treated as absorbed by the effects.
ABSORBED_TOL = 1e-12
# A regressor whose variation left after the earlier kept regressors is below
# this share of its two-way demeaned sum of squares is collinear.
COLLINEAR_TOL = 1e-10
# Largest parameter table (groups x numbers per group x 8 bytes) that is
# broadcast to the rows; larger tables are joined by a shuffle.
MAX_BROADCAST_PARAM_BYTES = 64 * 1024 * 1024

COEF_FIELDS = [
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("df", T.LongType()),
]


@dataclass
class GroupFit:
    """Solved moments of one group."""

    n: int
    units: int
    periods: int
    kept: list[bool]
    beta: np.ndarray  # one entry per regressor, nan when dropped
    bread: np.ndarray | None  # inverse of the kept two-way moment matrix
    pi: np.ndarray | None = None  # T x (1 + K): projection of each column on period dummies
    moments: np.ndarray | None = None  # (1 + K) x (1 + K) two-way demeaned moments

    def coefficient_rows(self, terms: Sequence[str], meat: np.ndarray | None) -> list[tuple]:
        """Rows (term, estimate, std_error, statistic, p_value, n, df), Student t test.

        The covariance is B^-1 (sum_g s_g s_g') B^-1 without a small-sample
        factor; df = n - G - T + 1 - K with K the estimated slopes.
        """
        idx = np.flatnonzero(self.kept)
        df = self.n - self.units - self.periods + 1 - len(idx)
        if self.bread is None or meat is None:
            return [(term, None, None, None, None, self.n, df) for term in terms]
        variance = dict(zip(idx, np.diag(self.bread @ meat[np.ix_(idx, idx)] @ self.bread), strict=True))
        rows = []
        for j, term in enumerate(terms):
            if not self.kept[j]:
                rows.append((term, None, None, None, None, self.n, df))
                continue
            estimate = float(self.beta[j])
            error = float(np.sqrt(variance[j])) if variance[j] >= 0 else None
            ratio = estimate / error if error else None
            rows.append((term, estimate, error, ratio, stats.t_two_sided_p(ratio, df), self.n, df))
        return rows


def _pinv_psd(a: np.ndarray) -> np.ndarray:
    """Pseudo-inverse of a symmetric positive semi-definite matrix."""
    if a.size == 0:
        return a.copy()
    vals, vecs = np.linalg.eigh((a + a.T) / 2.0)
    top = max(float(vals.max()), 0.0)
    keep = vals > top * 1e-11 if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return (vecs * inv) @ vecs.T


def select_regressors(m_xx: np.ndarray, raw_ss: np.ndarray) -> list[bool]:
    """Keep regressors in order; drop those absorbed by the effects or collinear with earlier ones."""
    k = m_xx.shape[0]
    kept: list[bool] = []
    idx: list[int] = []
    for j in range(k):
        mjj = float(m_xx[j, j])
        if not np.isfinite(mjj) or mjj <= ABSORBED_TOL * max(float(raw_ss[j]), 0.0) or mjj <= 0:
            kept.append(False)
            continue
        if idx:
            s = np.ix_(idx, idx)
            scale = 1.0 / np.sqrt(np.diag(m_xx)[idx])
            sub = m_xx[s] * np.outer(scale, scale)
            cross = m_xx[idx, j] * scale
            try:
                coef = np.linalg.solve(sub, cross)
            except np.linalg.LinAlgError:
                coef = np.linalg.lstsq(sub, cross, rcond=None)[0]
            resid = mjj - float(cross @ coef)
        else:
            resid = mjj
        if resid > COLLINEAR_TOL * mjj:
            kept.append(True)
            idx.append(j)
        else:
            kept.append(False)
    return kept


def solve_kept(m: np.ndarray, kept: list[bool]) -> tuple[np.ndarray, np.ndarray | None]:
    """Slopes (nan where dropped) and inverse moment matrix of the kept regressors.

    ``m`` is the (1 + K) x (1 + K) moment matrix with the outcome first.
    """
    k = m.shape[0] - 1
    beta = np.full(k, np.nan)
    idx = [j for j in range(k) if kept[j]]
    if not idx:
        return beta, None
    sel = [j + 1 for j in idx]
    mxx = m[np.ix_(sel, sel)]
    mxy = m[sel, 0]
    scale = 1.0 / np.sqrt(np.diag(mxx))
    scaled = mxx * np.outer(scale, scale)
    inv_scaled = np.linalg.inv(scaled)
    bread = inv_scaled * np.outer(scale, scale)
    beta[idx] = bread @ mxy
    return beta, bread


def solve_group(
    n: int,
    units: float,
    hvv: np.ndarray,
    raw: np.ndarray,
    hvd: np.ndarray,
    nt: np.ndarray,
    q: np.ndarray,
) -> GroupFit:
    """Eliminate the period block from the unit-demeaned moments and solve the slopes."""
    hdd = np.diag(nt) - (q + q.T) / 2.0
    pi = _pinv_psd(hdd) @ hvd.T  # T x m
    mom = hvv - hvd @ pi
    mom = (mom + mom.T) / 2.0
    kept = select_regressors(mom[1:, 1:], raw[1:])
    beta, bread = solve_kept(mom, kept)
    return GroupFit(
        n=int(n),
        units=int(round(units)),
        periods=int(np.count_nonzero(nt > 0)),
        kept=kept,
        beta=beta,
        bread=bread,
        pi=pi,
        moments=mom,
    )


def solve_periods(rows: Iterable[Mapping], m: int, periods: int) -> GroupFit:
    """Solve one model from the moments of its periods, ``m`` being the number of its columns."""
    upper = np.triu_indices(m)
    hvv, raw, hvd = np.zeros((m, m)), np.zeros(m), np.zeros((m, periods))
    nt, q = np.zeros(periods), np.zeros((periods, periods))
    n, units = 0, 0.0
    for row in rows:
        t = row["_t"]
        n += int(row["_n"])
        units += row["_units"]
        nt[t] = row["_nt"]
        q[t] = row["_q"]
        moments = np.asarray(row["_v"])
        hvv[upper] += moments[: -2 * m]
        hvd[:, t] = moments[-2 * m : -m]
        raw += moments[-m:]
    return solve_group(n, units, np.triu(hvv) + np.triu(hvv, 1).T, raw, hvd, nt, q)


def _weighted_sums(by: list[str], group: str, periods: int):
    """Sum the moment vectors of a task's units with the weights of every group, block by block.

    The last numbers of a vector count the unit's rows by period; their outer
    product over the number of rows is added here.
    """

    def run(batches):
        held: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            parts = batch.groupby(by, dropna=False, sort=False) if by else [((), batch)]
            for key, rows in parts:
                for at in range(0, len(rows), 256):
                    block = rows.iloc[at : at + 256]
                    vectors = np.stack(block["_vec"])
                    present = vectors[:, -periods:]
                    outer = present[:, :, None] * present[:, None, :] / vectors[:, :1, None]
                    vectors = np.hstack([vectors, outer.reshape(len(block), -1)])
                    lengths = [len(w) for w in block["_weights"]]
                    groups, place = np.unique(np.concatenate(block["_groups"].to_list()), return_inverse=True)
                    weights = np.zeros((len(groups), len(block)))
                    weights[place, np.repeat(np.arange(len(block)), lengths)] = np.concatenate(block["_weights"].to_list())
                    sums = weights @ vectors
                    if key in held:
                        groups, place = np.unique(np.concatenate([held[key][0], groups]), return_inverse=True)
                        total = np.zeros((len(groups), sums.shape[1]))
                        total[place[: len(held[key][0])]] = held[key][1]
                        total[place[len(held[key][0]) :]] += sums
                        sums = total
                    held[key] = groups, sums
        for key, (groups, sums) in held.items():
            out = pd.DataFrame({group: groups, "_s": list(sums)})
            for name, value in zip(by, key, strict=True):
                out[name] = value
            yield out[[*by, group, "_s"]]

    return run


class TwoWayFE:
    """Two-way fixed-effects fit of ``y`` on ``xs`` with unit and period effects.

    Rows with a null in ``y``, any regressor, the period or the weight, and
    rows with a non-positive weight, are left out.  ``by`` columns fit one
    model per group.  Call :meth:`fit` first.
    """

    def __init__(
        self,
        data: DataFrame,
        y: str,
        xs: Sequence[str],
        unit: str,
        time: str,
        by: Sequence[str] = (),
        weight: str | None = None,
        periods: Sequence[int] | None = None,
        carry: Sequence[str] = (),
    ):
        self.y = y
        self.xs = list(xs)
        self.unit = unit
        self.time = time
        self.by = list(by)
        self.weight = weight
        self.cols = [y] + self.xs
        w = F.col(weight).cast("double") if weight else F.lit(1.0)
        rows = data.select(
            *[F.col(b) for b in self.by],
            F.col(unit),
            F.col(time),
            w.alias("_w"),
            *[F.col(c).cast("double").alias(c) for c in self.cols],
            *[F.col(c) for c in carry if c not in self.cols],
        )
        rows = rows.dropna(subset=self.cols + [time, "_w"]).filter(F.col("_w") > 0)
        if periods is None:
            periods = sorted(
                r[0] for r in rows.select(time).distinct().limit(MAX_PERIODS + 1).collect()
            )
        periods = sorted(periods)
        if len(periods) > MAX_PERIODS:
            raise ValueError(
                f"{len(periods)} distinct periods exceed the supported {MAX_PERIODS}"
            )
        self.periods = list(periods)
        period_array = F.array(*[F.lit(p) for p in self.periods])
        place = F.array_position(period_array, F.col(time)) - 1
        unknown = F.raise_error(F.concat(F.lit("not among the model's periods: "), F.col(time).cast("string")))
        rows = rows.withColumn("_t", F.when(place >= 0, place).otherwise(unknown.cast("long")).cast("int"))
        self.rows = rows
        self.single: GroupFit | None = None  # the fit of a model without groups
        self.solved: DataFrame | None = None  # one row per group with its fit

    @property
    def fits(self) -> dict[tuple, GroupFit]:
        """The fit of a model without groups, under the key ``()``; those of groups stay in ``solved``."""
        return {} if self.single is None else {(): self.single}

    # -- Spark passes -----------------------------------------------------

    def _unit_window(self):
        return Window.partitionBy(*[F.col(b) for b in self.by], F.col(self.unit))

    def _demeaned(self) -> DataFrame:
        """Rows with the weighted unit mean subtracted from every column (``_d_<col>``)."""
        uw = self._unit_window()
        out = self.rows.withColumns(
            {
                "_wsum": F.sum("_w").over(uw),
                **{f"_m_{c}": F.sum(F.col("_w") * F.col(c)).over(uw) for c in self.cols},
            }
        )
        out = out.withColumns(
            {f"_d_{c}": F.col(c) - F.col(f"_m_{c}") / F.col("_wsum") for c in self.cols}
        )
        return out.drop(*[f"_m_{c}" for c in self.cols])

    def _period_moments(self) -> DataFrame:
        """All moments, summed per (group, period) in one Spark job.

        They are the unit-demeaned cross products, the period column sums
        and, for the period block, each row's weight times its unit's
        normalised weight profile.  Units are counted as the sum of
        1 / (rows of the unit).
        """
        T_ = len(self.periods)
        m = len(self.cols)
        uw = self._unit_window()
        dm = self._demeaned().withColumn("_urows", F.count(F.lit(1)).over(uw))
        # The unit's weight in each period: one dense vector, summed over the unit's rows.
        own = F.transform(
            F.sequence(F.lit(0), F.lit(T_ - 1)),
            lambda s: F.when(s == F.col("_t"), F.col("_w")).otherwise(F.lit(0.0)),
        )
        dm = dm.withColumn("_own", array_to_vector(own))
        profile = Summarizer.metrics("sum").summary(F.col("_own")).over(uw)
        dm = dm.withColumn("_prof", profile["sum"])
        # All other moments of a row as one vector: products of the demeaned columns, these columns, squares.
        d = F.col("_dv")
        products = F.flatten(F.transform(
            F.sequence(F.lit(1), F.lit(m)),
            lambda i: F.transform(F.slice(d, i, m), lambda v: v * F.element_at(d, i)),
        ))
        squares = F.array(*[F.col(c) * F.col(c) for c in self.cols])
        dm = dm.withColumn("_dv", F.array(*[F.col(f"_d_{c}") for c in self.cols]))
        dm = dm.withColumn("_moments", array_to_vector(F.concat(products, d, squares)))
        total = Summarizer.metrics("sum")
        return dm.groupBy(*self.by, "_t").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.lit(1.0) / F.col("_urows")).alias("_units"),
            F.sum("_w").alias("_nt"),
            total.summary(F.col("_prof"), F.col("_w") / F.col("_wsum")).alias("_q"),
            total.summary(F.col("_moments"), F.col("_w")).alias("_v"),
        ).withColumns({"_q": vector_to_array("_q.sum"), "_v": vector_to_array("_v.sum")})

    def fit(self) -> TwoWayFE:
        """Reduce the rows to moments and solve the model, or every group's model in the tasks that hold its sums."""
        moments = self._period_moments()
        by, m, periods = self.by, len(self.cols), len(self.periods)
        if not by:
            rows = moments.collect()  # one per period
            self.single = solve_periods(rows, m, periods) if rows else None
            return self

        def solve(group: pd.DataFrame) -> pd.DataFrame:
            fit = solve_periods(group.to_dict("records"), m, periods)
            bread = np.zeros(0) if fit.bread is None else fit.bread.ravel()
            return group[by].head(1).assign(
                _n=fit.n, _units=fit.units, _periods=fit.periods, _kept=[fit.kept], _beta=[np.nan_to_num(fit.beta)],
                _bread=[bread], _pi=[fit.pi.T.ravel()],
            )

        schema = T.StructType([moments.schema[b] for b in by])
        for name in ("_n", "_units", "_periods"):
            schema.add(name, T.LongType())
        schema.add("_kept", T.ArrayType(T.BooleanType()))
        for name in ("_beta", "_bread", "_pi"):
            schema.add(name, T.ArrayType(T.DoubleType()))
        scratch_root(moments.sparkSession)
        self.solved = moments.groupBy(*by).applyInPandas(solve, schema).checkpoint()
        return self

    def unit_weight_slopes(
        self, weights: DataFrame, group: str, weight: str, required: Sequence[str] = ()
    ) -> DataFrame:
        """Slopes (by..., group, term, estimate) of one fit per value of ``group``, units having constant weights.

        ``weights`` has the ``group`` column, the unit column and ``weight``
        (a unit left out of a group has no row).  With a weight that is
        constant within a unit, the unit means do not change, so each unit's
        contribution to every moment is a fixed vector; a group's moments are
        the weighted sum of its units' vectors.  All groups together are a
        matrix product of weights and vectors.  Each task multiplies its
        block of units and passes on one row of sums for each group, which is
        what makes a many-replicate cluster bootstrap cheap.  The groups are
        solved in the tasks that hold their sums.  The model must be built
        without row weights.  With ``by`` columns (for example fake break
        years), every model group is fitted for every weight group, the
        weights being joined on the unit alone.  Dropped regressors have no
        row, nor have fits that don't estimate every ``required`` term.
        """
        if self.weight:
            raise ValueError("unit_weight_slopes needs a model without row weights")
        by = list(self.by)
        T_ = len(self.periods)
        m = len(self.cols)
        pairs = [(i, j) for i in range(m) for j in range(i, m)]
        dm = self._demeaned()
        cells = dm.groupBy(*by, self.unit, "_t").agg(
            F.count(F.lit(1)).alias("_cnt"),
            *[F.sum(f"_d_{c}").alias(f"_sd{i}") for i, c in enumerate(self.cols)],
            *[F.sum(F.col(f"_d_{self.cols[i]}") * F.col(f"_d_{self.cols[j]}")).alias(f"_p{i}_{j}") for i, j in pairs],
            *[F.sum(F.col(c) * F.col(c)).alias(f"_r{i}") for i, c in enumerate(self.cols)],
        )
        per_unit = cells.groupBy(*by, self.unit).agg(
            F.sum("_cnt").cast("double").alias("_n"),
            *[F.sum(f"_p{i}_{j}").alias(f"_p{i}_{j}") for i, j in pairs],
            *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(m)],
            F.map_from_entries(
                F.collect_list(F.struct("_t", F.struct("_cnt", *[f"_sd{i}" for i in range(m)])))
            ).alias("_cells"),
        )
        seq = F.sequence(F.lit(0), F.lit(T_ - 1))

        def cell(t):
            return F.element_at(F.col("_cells"), t)

        presence = F.transform(seq, lambda t: F.coalesce(cell(t)["_cnt"].cast("double"), F.lit(0.0)))
        def column_by_period(k):
            return F.transform(seq, lambda t: F.coalesce(cell(t)[f"_sd{k}"], F.lit(0.0)))

        period_sums = F.flatten(F.array(*[column_by_period(k) for k in range(m)]))
        head = F.array(
            F.col("_n"), F.lit(1.0),
            *[F.col(f"_p{i}_{j}") for i, j in pairs],
            *[F.col(f"_r{i}") for i in range(m)],
        )
        vec = per_unit.withColumn("_pres", presence).select(
            *by, self.unit, F.concat(head, period_sums, F.col("_pres")).alias("_vec")
        )
        per_weight = weights.groupBy(self.unit).agg(
            F.collect_list(F.struct(F.col(group).alias("g"), F.col(weight).cast("double").alias("w"))).alias("_cw")
        )
        joined = join_null_safe(vec, per_weight, [self.unit], "inner").select(
            *by, "_vec", F.col("_cw.g").alias("_groups"), F.col("_cw.w").alias("_weights")
        )
        keys = [*by, group]
        fields = [*(joined.schema[b] for b in by), weights.schema[group]]
        sums = (
            joined.mapInPandas(_weighted_sums(by, group, T_), T.StructType([*fields, T.StructField("_s", T.ArrayType(T.DoubleType()))]))
            .groupBy(*keys).agg(Summarizer.metrics("sum").summary(array_to_vector("_s")).alias("_s"))
            .select(*keys, vector_to_array("_s.sum").alias("_sums"))
        )
        schema = T.StructType(
            [sums.schema[k] for k in keys]
            + [T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())]
        )
        terms, needed = self.xs, [self.xs.index(r) for r in required]
        ends = np.cumsum([2, len(pairs), m, m * T_, T_, T_ * T_])

        def solve(batches):
            for batch in batches:
                rows, slopes = [], []
                for row, sums_of_row in enumerate(batch["_sums"]):
                    (n, units), products, raw, hvd, nt, q = np.split(np.asarray(sums_of_row), ends[:-1])
                    hvv = np.zeros((m, m))
                    for (i, j), value in zip(pairs, products, strict=True):
                        hvv[i, j] = hvv[j, i] = value
                    fit = solve_group(round(n), units, hvv, raw, hvd.reshape(m, T_), nt, q.reshape(T_, T_))
                    if all(fit.kept[j] for j in needed):
                        found = [(t, b) for t, b, kept in zip(terms, fit.beta, fit.kept, strict=True) if kept]
                        rows += [row] * len(found)
                        slopes += found
                out = batch[keys].iloc[rows].reset_index(drop=True)
                yield out.assign(term=[t for t, _ in slopes], estimate=[float(b) for _, b in slopes])

        return sums.mapInPandas(solve, schema)

    # -- per-row results ----------------------------------------------------

    def _with_params(self, df: DataFrame) -> DataFrame:
        """Attach per-group parameters: ``_pi_<i>`` arrays and ``_beta`` array."""
        m = len(self.cols)
        if not self.by:
            fit = self.single
            if fit is None:
                return df.limit(0).withColumn("_beta", F.array()).select(
                    "*", *[F.array().cast("array<double>").alias(f"_pi_{i}") for i in range(m)]
                )
            return df.select(
                "*",
                F.array(*[F.lit(float(v)) for v in np.nan_to_num(fit.beta)]).alias("_beta"),
                *[
                    F.array(*[F.lit(float(v)) for v in fit.pi[:, i]]).alias(f"_pi_{i}")
                    for i in range(m)
                ],
            )
        periods = len(self.periods)
        params = self.solved.select(
            *self.by, "_beta", *[F.slice("_pi", i * periods + 1, periods).alias(f"_pi_{i}") for i in range(m)]
        )
        if self.solved.count() * (len(self.xs) + m * periods) * 8 <= MAX_BROADCAST_PARAM_BYTES:
            params = F.broadcast(params)
        return join_null_safe(df, params, self.by, "inner")

    def transformed(self) -> DataFrame:
        """Rows used by the fit with two-way demeaned columns ``<col>_tilde`` and residual ``_e``."""
        uw = self._unit_window()
        df = self._with_params(self._demeaned())
        df = df.withColumns(
            {
                f"_pt_{i}": F.element_at(F.col(f"_pi_{i}"), F.col("_t") + 1)
                for i in range(len(self.cols))
            }
        )
        df = df.withColumns(
            {
                f"{c}_tilde": F.col(f"_d_{c}")
                - (
                    F.col(f"_pt_{i}")
                    - F.sum(F.col("_w") * F.col(f"_pt_{i}")).over(uw) / F.col("_wsum")
                )
                for i, c in enumerate(self.cols)
            }
        )
        fitted = F.lit(0.0)
        for j, x in enumerate(self.xs):
            fitted = fitted + F.element_at(F.col("_beta"), j + 1) * F.col(f"{x}_tilde")
        df = df.withColumn("_e", F.col(f"{self.y}_tilde") - fitted)
        drop = [c for c in df.columns if c.startswith(("_pt_", "_pi_", "_d_"))]
        return df.drop(*drop, "_beta")

    def unit_scores(self, resid: Column | None = None) -> DataFrame:
        """Per (group, unit): score of each regressor, sum of x~ times the weighted residual.

        ``resid`` replaces the weighted residual ``w * e`` when given (Poisson
        uses ``y - mu``).
        """
        r = resid if resid is not None else F.col("_w") * F.col("_e")
        df = self.transformed()
        aggs = [
            F.sum(F.col(f"{x}_tilde") * r).alias(f"_s_{j}") for j, x in enumerate(self.xs)
        ]
        return df.groupBy(*self.by, self.unit).agg(*aggs)

    def cluster_meat(self, scores: DataFrame) -> DataFrame:
        """Per group, the sum over units of the outer product of the scores (``_meat``, K x K row by row)."""
        k = range(len(self.xs))
        products = [F.coalesce(F.sum(F.col(f"_s_{i}") * F.col(f"_s_{j}")), F.lit(0.0)) for i in k for j in k]
        return scores.groupBy(*self.by).agg(F.array(*products).alias("_meat"))

    # -- tables -------------------------------------------------------------

    def coefficients(self) -> DataFrame:
        """Coefficient table (by..., then ``COEF_FIELDS``) with unit-clustered errors.

        Without a usable row, a single model has its terms with n = 0 and
        nulls; a group without one has no row.
        """
        terms, k = self.xs, len(self.xs)
        spark = self.rows.sparkSession
        if not self.by:
            if self.single is None:
                return spark.createDataFrame([(term, None, None, None, None, 0, None) for term in terms], T.StructType(COEF_FIELDS))
            meat = np.reshape(self.cluster_meat(self.unit_scores()).first()["_meat"], (k, k))
            return spark.createDataFrame(self.single.coefficient_rows(terms, meat), T.StructType(COEF_FIELDS))
        by, names = self.by, [f.name for f in COEF_FIELDS]

        def tabulate(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            for batch in batches:
                rows, place = [], []
                for at, r in enumerate(batch.to_dict("records")):
                    size = sum(r["_kept"])
                    bread = np.reshape(r["_bread"], (size, size)) if size else None
                    fit = GroupFit(r["_n"], r["_units"], r["_periods"], list(r["_kept"]), r["_beta"], bread)
                    rows += fit.coefficient_rows(terms, np.reshape(r["_meat"], (k, k)))
                    place += [at] * k
                table = pd.DataFrame(rows, columns=names, dtype=object)
                yield pd.concat([batch[by].iloc[place].reset_index(drop=True), table], axis=1)

        solved = join_null_safe(self.solved.drop("_pi"), self.cluster_meat(self.unit_scores()), by)
        schema = T.StructType([*(solved.schema[b] for b in by), *COEF_FIELDS])
        return solved.mapInPandas(tabulate, schema)
