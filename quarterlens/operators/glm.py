"""Logistic regression fitted as distributed Newton (IRLS) iterations.

Each iteration is one Spark aggregation of the weighted cross products XᵀWX and the
score Xᵀ(y − p); only those p×p sums reach the driver, which solves the small
system. Many related models (stepwise candidates, nested models, cross-validation
folds, profile-likelihood constraints) are fitted together: each task adds up its rows for
all models, block by block, so a whole batch costs one pass over the data per iteration.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.distributions import norm_sf

MAX_ITER = 60
TOL = 1e-10
#: How many times what a model has yet to gain it must lack before it is ruled out.
MARGIN = 20
#: Rows of a large table, about, that give the first coefficients of its models.
SAMPLE = 20_000


@dataclass
class ModelSpec:
    """One model of a batch: the active term positions, fixed offsets (position ->
    coefficient) and an optional fold left out of training."""

    active: list[int]
    fixed: dict[int, float] = field(default_factory=dict)
    holdout_fold: int | None = None
    start: dict[int, float] = field(default_factory=dict)


@dataclass
class LogitFit:
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    loglik: float
    n: int
    iterations: int
    converged: bool

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0, None))

    @property
    def aic(self) -> float:
        return 2 * len(self.terms) - 2 * self.loglik

    def without(self, dropped: list[str]) -> tuple[list[str], np.ndarray]:
        """The other terms, and about their coefficients in a model that lacks the dropped ones."""
        out = [i for i, t in enumerate(self.terms) if t in dropped]
        keep = [i for i, t in enumerate(self.terms) if t not in dropped]
        shift = self.cov[np.ix_(keep, out)] @ np.linalg.pinv(self.cov[np.ix_(out, out)]) @ self.beta[out]
        return [self.terms[i] for i in keep], self.beta[keep] - shift

    def coef(self, term: str) -> float:
        return float(self.beta[self.terms.index(term)])

    def table(self) -> list[tuple]:
        rows = []
        for t, b, s in zip(self.terms, self.beta, self.se):
            z = b / s if s > 0 else float("nan")
            p = 2 * norm_sf(abs(z)) if math.isfinite(z) else float("nan")
            rows.append((t, float(b), float(s), float(z), float(p)))
        return rows


def _numbers(column: pa.Array) -> np.ndarray:
    return column.fill_null(0.0).to_numpy(zero_copy_only=False)


def _known(column: pa.Array) -> np.ndarray:
    return column.is_valid().to_numpy(zero_copy_only=False)


#: Rows that one step of the sums handles, few enough for a processor's cache.
BLOCK = 2048


def _add_sums(total: np.ndarray, specs: list[ModelSpec], betas: list[np.ndarray], x: np.ndarray, known: np.ndarray, y: np.ndarray,
              labelled: np.ndarray, fold: np.ndarray | None) -> None:
    """Add rows (columns of ``x``) to each model's log-likelihood, count, score and products of all pairs of terms."""
    k = len(x)
    kept = np.ones((len(specs), len(y)))
    eta = np.zeros_like(kept)
    for i, (spec, beta) in enumerate(zip(specs, betas)):
        if fold is not None and spec.holdout_fold is not None:
            kept[i] = fold != spec.holdout_fold
        eta[i] = beta @ x[spec.active]
        for pos, c in spec.fixed.items():
            eta[i] += c * x[pos]
    total[:, 1] += kept.sum(axis=1)
    if not known.all():
        for i, spec in enumerate(specs):
            kept[i] *= known[[*spec.active, *spec.fixed]].all(axis=0)
    small = np.exp(-np.abs(eta))
    one = 1.0 + small
    p = np.where(eta >= 0, 1.0, small) / one
    used = kept * labelled
    total[:, 0] += np.sum((y * eta - np.maximum(eta, 0.0) - np.log(one)) * used, axis=1)
    total[:, 2:2 + k] += ((y - p) * used) @ x.T
    weight, at = small / one ** 2 * kept, 2 + k
    for i in range(k):
        total[:, at:at + k - i] += (weight * x[i]) @ x[i:].T if len(specs) < k else weight @ (x[i] * x[i:]).T
        at += k - i


def _added(batches: Iterator[pa.RecordBatch], specs: list[ModelSpec], betas: list[np.ndarray], k: int) -> np.ndarray:
    """Sums of all rows of the batches for each model, over ``k`` terms."""
    total = np.zeros((len(specs), 2 + k + k * (k + 1) // 2))
    for batch in batches:
        x = np.stack([_numbers(batch.column(f"x{i}")) for i in range(k)])
        known = np.stack([_known(batch.column(f"x{i}")) for i in range(k)])
        y, labelled = _numbers(batch.column("y")), _known(batch.column("y"))
        fold = batch.column("fold").fill_null(-1).to_numpy(zero_copy_only=False) if "fold" in batch.schema.names else None
        for start in range(0, len(y), BLOCK):
            part = slice(start, start + BLOCK)
            _add_sums(total, specs, betas, x[:, part], known[:, part], y[part], labelled[part], None if fold is None else fold[part])
    return total


class Design:
    """A cached design: label ``y`` (0/1), term columns ``x0..x{k-1}`` and an optional fold."""

    def __init__(self, df: DataFrame, y: Column, terms: dict[str, Column], fold: Column | None = None):
        self.names = list(terms)
        cols = [y.cast("double").alias("y")] + [c.cast("double").alias(f"x{i}") for i, c in enumerate(terms.values())]
        if fold is not None:
            cols.append(fold.cast("int").alias("fold"))
        self.df = df.select(*cols).persist()

    def unpersist(self):
        self.df.unpersist()

    def index(self, name: str) -> int:
        return self.names.index(name)

    def _total(self, specs: list[ModelSpec], betas: list[np.ndarray]) -> np.ndarray:
        k = len(self.names)

        def add(batches):
            total = _added(batches, specs, betas, k)
            cfg, at = np.divmod(np.arange(total.size, dtype="int32"), np.int32(total.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(cfg), pa.array(at), pa.array(total.ravel())], names=["cfg", "at", "v"])

        total = np.zeros((len(specs), 2 + k + k * (k + 1) // 2))
        for r in self.df.mapInArrow(add, "cfg int, at int, v double").groupBy("cfg", "at").agg(F.sum("v").alias("v")).collect():
            total[r["cfg"], r["at"]] = r["v"]
        return total

    def _starts(self, specs: list[ModelSpec]) -> list[np.ndarray]:
        """First coefficients: those of a few rows if the table is large, which saves most passes over all rows."""
        zero = [np.array([s.start.get(p, 0.0) for p in s.active]) for s in specs]
        rows = self.df.count()
        if rows <= 10 * SAMPLE:
            return zero
        few = _FewRows(self.names, self.df.sample(SAMPLE / rows, seed=1).toArrow().to_batches())
        return [f.beta if f.converged and np.isfinite(f.beta).all() else z for f, z in zip(few.fit_many(specs, zero), zero)]

    def _pass(self, specs: list[ModelSpec], betas: list[np.ndarray]):
        """(log-likelihood, rows, score, information matrix) of every spec at its coefficients.

        A row without a value in a term of a model adds nothing to that model's sums."""
        k = len(self.names)
        total = self._total(specs, betas)
        out = []
        for spec, sums in zip(specs, total):
            h = np.empty((k, k))
            h[np.triu_indices(k)] = sums[2 + k:]
            h.T[np.triu_indices(k)] = sums[2 + k:]
            out.append((float(sums[0]), int(round(sums[1])), sums[2:2 + k][spec.active], h[np.ix_(spec.active, spec.active)]))
        return out

    def fit_many(self, specs: list[ModelSpec], betas: list[np.ndarray] | None = None, beat: float | None = None) -> list[LogitFit | None]:
        """Fits every spec to convergence by damped Newton steps; a step that lowers
        the log-likelihood is halved. Converged specs leave the batch early.

        With ``beat``, only the spec with the least AIC below it is wanted. Others leave as soon as they can't be
        that one, and are None: half the Newton decrement tells what a fit has yet to gain, and a spec leaves when it
        lacks more than ``MARGIN`` times as much."""
        betas = betas or self._starts(specs)
        betas = [np.asarray(b, dtype=float).copy() for b in betas]
        done: dict[int, LogitFit | None] = {}
        best: list[tuple | None] = [None] * len(specs)  # (ll, beta, step) at the last accepted point
        for it in range(1, MAX_ITER + 1):
            todo = [k for k in range(len(specs)) if k not in done]
            if not todo:
                break
            results = self._pass([specs[k] for k in todo], [betas[k] for k in todo])
            if beat is not None:
                beat = min([beat, *(2 * len(specs[k].active) - 2 * r[0] for k, r in zip(todo, results) if math.isfinite(r[0]))])
            for k, (ll, n, g, h) in zip(todo, results):
                names = [self.names[p] for p in specs[k].active]
                prev = best[k]
                if prev is not None and (not math.isfinite(ll) or ll < prev[0] - 1e-9 * (1 + abs(prev[0]))):
                    # Backtrack: halve the step taken from the last accepted point.
                    half = prev[2] / 2.0
                    best[k] = (prev[0], prev[1], half, prev[3])
                    betas[k] = prev[1] + half
                    if np.max(np.abs(half)) < 1e-12:
                        done[k] = LogitFit(names, prev[1], prev[3], prev[0], n, it, True)
                    continue
                try:
                    step = np.linalg.solve(h, g)
                    cov = np.linalg.inv(h)
                except np.linalg.LinAlgError:
                    step = np.linalg.lstsq(h, g, rcond=None)[0]
                    cov = np.linalg.pinv(h)
                if beat is not None and 2 * len(step) - 2 * ll - beat > MARGIN * abs(float(g @ step)) + 1e-6 * (1 + abs(beat)):
                    done[k] = None
                    continue
                small = np.max(np.abs(step)) < 1e-9 if len(step) else True
                flat = prev is not None and abs(ll - prev[0]) < TOL * (1 + abs(ll))
                if small or (flat and np.max(np.abs(step)) < 1e-6):
                    done[k] = LogitFit(names, betas[k], cov, ll, n, it, True)
                    continue
                best[k] = (ll, betas[k].copy(), step, cov)
                betas[k] = betas[k] + step
                if it == MAX_ITER:
                    done[k] = LogitFit(names, betas[k], cov, ll, n, it, False)
        for k in range(len(specs)):
            if k not in done:
                names = [self.names[p] for p in specs[k].active]
                if best[k] is not None:
                    done[k] = LogitFit(names, best[k][1], best[k][3], best[k][0], 0, MAX_ITER, False)
                else:
                    size = len(specs[k].active)
                    done[k] = LogitFit(names, betas[k], np.full((size, size), np.nan), float("nan"), 0,
                                       MAX_ITER, False)
        return [done[k] for k in range(len(specs))]

    def fit(self, active: list[str] | None = None) -> LogitFit:
        pos = [self.index(t) for t in (active or self.names)]
        return self.fit_many([ModelSpec(pos)])[0]

    def profile_limits(self, fit: LogitFit, terms: list[str], level: float = 0.95,
                       tol: float = 1e-7, max_outer: int = 40) -> dict[str, tuple[float, float]]:
        """Profile-likelihood limits of single coefficients of ``fit``."""
        found = self.profile_limits_many([(fit, t) for t in terms], level, tol, max_outer)
        return {t: found[i] for i, t in enumerate(terms)}

    def profile_limits_many(self, jobs: list[tuple[LogitFit, str]], level: float = 0.95,
                            tol: float = 1e-7, max_outer: int = 40) -> list[tuple[float, float]]:
        """Profile-likelihood limits for several (model, coefficient) pairs at once.

        A limit is where twice the drop of the log-likelihood, the other coefficients
        re-maximised, equals the chi-square(1) quantile. Each search is a secant
        iteration on the signed root deviance; every step of every search fixes the
        coefficient as an offset and refits, all searches sharing the same passes."""
        from quarterlens.functions.distributions import norm_ppf

        z = norm_ppf(0.5 + level / 2.0)
        keys = [(i, s) for i in range(len(jobs)) for s in (-1.0, 1.0)]
        info = {}
        for i, (fit, t) in enumerate(jobs):
            j = fit.terms.index(t)
            info[i] = (fit, j, [self.index(x) for x in fit.terms])
        cur = {(i, s): info[i][0].beta[info[i][1]] + s * z * info[i][0].se[info[i][1]] for i, s in keys}
        prev = {(i, s): (info[i][0].beta[info[i][1]], 0.0) for i, s in keys}
        warm = {}
        result: dict[tuple[int, float], float] = {}
        for _ in range(max_outer):
            open_keys = [k for k in keys if k not in result]
            if not open_keys:
                break
            specs, starts = [], []
            for i, side in open_keys:
                fit, j, active = info[i]
                pos = active[j]
                rest = [p for p in active if p != pos]
                specs.append(ModelSpec(rest, fixed={pos: cur[(i, side)]}))
                starts.append(warm.get((i, side), np.array([fit.beta[active.index(p)] for p in rest])))
            for key, f in zip(open_keys, self.fit_many(specs, starts)):
                i, side = key
                fit, j, _ = info[i]
                warm[key] = f.beta
                b = cur[key]
                r = side * math.sqrt(2.0 * max(fit.loglik - f.loglik, 0.0))
                target = side * z
                if abs(r - target) < tol or not math.isfinite(r):
                    result[key] = b
                    continue
                b_prev, r_prev = prev[key]
                if r == r_prev:
                    b_new = b + side * fit.se[j]
                else:
                    b_new = b + (target - r) * (b - b_prev) / (r - r_prev)
                prev[key] = (b, r)
                cur[key] = b_new
        for key in keys:
            result.setdefault(key, cur[key])
        return [(result[(i, -1.0)], result[(i, 1.0)]) for i in range(len(jobs))]


class _FewRows(Design):
    """A design of few rows, held in memory."""

    def __init__(self, names: list[str], batches: list[pa.RecordBatch]):
        self.names, self.batches = names, batches

    def _total(self, specs: list[ModelSpec], betas: list[np.ndarray]) -> np.ndarray:
        return _added(self.batches, specs, betas, len(self.names))


def save_model(fit: LogitFit, spark: SparkSession, path: str) -> None:
    """Stores a fitted model as a coefficient table with its covariance rows."""
    rows = [(t, float(b), [float(v) for v in fit.cov[i]]) for i, (t, b) in enumerate(zip(fit.terms, fit.beta))]
    spark.createDataFrame(rows, "term string, estimate double, cov array<double>").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    meta = {"loglik": fit.loglik, "n": fit.n, "iterations": fit.iterations, "converged": fit.converged,
            "terms": fit.terms}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(path, "meta"))


def load_model(spark: SparkSession, path: str) -> LogitFit:
    meta = json.loads(spark.read.parquet(os.path.join(path, "meta")).collect()[0]["meta"])
    coef = {r["term"]: r for r in spark.read.parquet(os.path.join(path, "coefficients")).collect()}
    terms = meta["terms"]
    beta = np.array([coef[t]["estimate"] for t in terms])
    cov = np.array([coef[t]["cov"] for t in terms])
    return LogitFit(terms, beta, cov, meta["loglik"], meta["n"], meta["iterations"], meta["converged"])


def linear_predictor(fit: LogitFit, terms: dict[str, Column]) -> Column:
    eta = F.lit(0.0)
    for t, b in zip(fit.terms, fit.beta):
        eta = eta + F.lit(float(b)) * terms[t].cast("double")
    return eta


def sigmoid(eta: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-eta))
