"""Known answers for the distributed logistic fits, tests and splits."""

import math

import numpy as np
from pyspark.sql import functions as F

from quarterlens.functions import distributions as D
from quarterlens.operators import glm as G
from quarterlens.operators import stats as ST


def test_distribution_functions():
    assert math.isclose(D.t_two_sided(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(D.chi2_upper(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(D.f_upper(1.0, 5, 5), 0.5, rel_tol=1e-9)
    assert math.isclose(D.norm_sf(1.959963984540054), 0.025, rel_tol=1e-9)


def test_normal_cdf_column_matches_erfc(spark):
    xs = [-8.0, -3.0, -1.0, 0.0, 0.5, 1.96, 4.0, 9.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double")
           .select(D.normal_cdf_col(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert abs(g - D.norm_cdf(x)) < 1e-12


def _two_by_two_rows(a, b, c, d):
    """A made-up 2x2 table of exposure x outcome as individual rows."""
    return [(1, 1)] * a + [(1, 0)] * b + [(0, 1)] * c + [(0, 0)] * d


def test_logit_on_one_binary_predictor_is_log_odds_ratio(spark):
    a, b, c, d = 64, 10, 84, 57
    df = spark.createDataFrame(_two_by_two_rows(a, b, c, d), "x int, y int")
    design = G.Design(df, F.col("y"), {"intercept": F.lit(1.0), "x": F.col("x")})
    fit = design.fit()
    design.unpersist()
    assert math.isclose(fit.coef("x"), math.log(a * d / (b * c)), rel_tol=1e-8)
    assert math.isclose(fit.se[1], math.sqrt(1 / a + 1 / b + 1 / c + 1 / d), rel_tol=1e-6)
    assert math.isclose(fit.coef("intercept"), math.log(c / d), rel_tol=1e-8)


def test_profile_limits_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.3 + 1.2 * x)))).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, y int")
    design = G.Design(df, F.col("y"), {"intercept": F.lit(1.0), "x": F.col("x")})
    fit = design.fit()
    lo, hi = design.profile_limits(fit, ["x"])["x"]
    design.unpersist()

    def ll(b0, b1):
        eta = b0 + b1 * x
        return float(np.sum(y * eta - np.logaddexp(0, eta)))

    def profile(b1):
        b0 = 0.0
        for _ in range(50):
            p = 1 / (1 + np.exp(-(b0 + b1 * x)))
            b0 += np.sum(y - p) / np.sum(p * (1 - p))
        return ll(b0, b1)

    for v in (lo, hi):
        assert abs(2 * (fit.loglik - profile(v)) - 3.841458820694124) < 1e-4


def test_chi_square_known_table():
    rows = {r[0]: r for r in ST.chi_square_rows(57, 10, 84, 64)}
    assert math.isclose(rows["pearson"][1], 16.3850, abs_tol=1e-3)
    assert rows["fisher"][3] < 0.001


def test_relative_risk_known_table():
    rows = {r[0]: r for r in ST.relative_risk_rows(64, 10, 84, 57)}
    assert math.isclose(rows["odds_ratio"][1], 4.3429, abs_tol=1e-4)


def test_models_of_a_batch_share_rows_without_copying_them(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-x))).astype(int)
    rows = [(float(a) if i % 9 else None, int(b), i % 4) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y int, fold int")
    design = G.Design(df, F.col("y"), {"intercept": F.lit(1.0), "x": F.col("x")}, F.col("fold"))
    monkeypatch.setattr(G.F, "explode", None)
    fits = design.fit_many([G.ModelSpec([0, 1], holdout_fold=k) for k in range(4)] + [G.ModelSpec([0])])
    design.unpersist()
    for k, fit in enumerate(fits[:4]):
        used = [(a, b) for a, b, fold in rows if a is not None and fold != k]
        design_matrix, label = np.array([(1.0, a) for a, _ in used]), np.array([b for _, b in used])
        p = 1 / (1 + np.exp(-design_matrix @ fit.beta))
        assert np.abs(design_matrix.T @ (label - p)).max() < 1e-6  # the score vanishes at the maximum
        assert fit.n == 300
    assert math.isclose(fits[4].beta[0], math.log(y.mean() / (1 - y.mean())), rel_tol=1e-8)


def _four_terms(spark, n):
    """A made-up design: the label depends much on a, a little on b and not on c."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 3))
    y = rng.random(n) < 1 / (1 + np.exp(1 - 1.5 * x[:, 0] - 0.3 * x[:, 1]))
    df = spark.createDataFrame([(*map(float, row), int(b)) for row, b in zip(x, y)], "a double, b double, c double, y int")
    return G.Design(df, F.col("y"), {"intercept": F.lit(1.0)} | {c: F.col(c) for c in "abc"})


def test_large_tables_take_few_passes_over_all_rows(spark, monkeypatch):
    design, passes = _four_terms(spark, 6000), []
    whole = design.fit()
    over_all = design._total
    monkeypatch.setattr(G, "SAMPLE", 500)
    monkeypatch.setattr(design, "_total", lambda *args: passes.append(1) or over_all(*args))
    fit = design.fit()
    design.unpersist()
    assert np.allclose(fit.beta, whole.beta, rtol=1e-9) and math.isclose(fit.loglik, whole.loglik, rel_tol=1e-12)
    assert fit.n == 6000 and len(passes) <= 5


def test_only_the_model_with_the_least_aic_is_fitted_to_the_end(spark):
    design = _four_terms(spark, 3000)
    fit = design.fit()
    reduced = [fit.without([c]) for c in "abc"]
    specs = [G.ModelSpec([design.index(t) for t in keep]) for keep, _ in reduced]
    found = design.fit_many(specs, [start for _, start in reduced], beat=fit.aic)
    each = design.fit_many(specs)
    design.unpersist()
    assert found[:2] == [None, None] and min(f.aic for f in each) == each[2].aic < fit.aic
    assert math.isclose(found[2].aic, each[2].aic, rel_tol=1e-12) and np.allclose(found[2].beta, each[2].beta, rtol=1e-8)
