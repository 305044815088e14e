"""Graduate placement survey jobs: tests of association, regressions and the placement
logistic model with saved-model scoring (table ``placements``)."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.operators import glm as G
from quarterlens.operators import stats as ST
from quarterlens.operators.crosstab import crosstab as crosstab_op
from quarterlens.session import new_run_dir, read_table

FACTORS = ["gender", "ssc_b", "hsc_b", "hsc_s", "degree_t", "workexp", "specialisation"]
SCORES = ["ssc_p", "hsc_p", "degree_p", "ptest_p", "mba_p"]
CHI2_1_95 = 3.841458820694124


def _placements(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "placements")


def placement_terms(interactions: bool = False) -> dict[str, Column]:
    """Reference-coded terms: gender 'M' against 'F', work experience 'Yes' against 'No'."""
    g = (F.col("gender") == "M").cast("double")
    w = (F.col("workexp") == "Yes").cast("double")
    d = F.col("degree_p").cast("double")
    terms = {"intercept": F.lit(1.0), "degree_p": d, "gender_M": g, "workexp_Yes": w}
    if interactions:
        terms.update({"degree_p:gender_M": d * g, "degree_p:workexp_Yes": d * w, "gender_M:workexp_Yes": g * w})
    return terms


def placed() -> Column:
    return (F.col("status") == "Placed").cast("double")


def fit_placement(spark: SparkSession, tables_dir: str) -> tuple[G.Design, G.LogitFit]:
    design = G.Design(_placements(spark, tables_dir), placed(), placement_terms())
    return design, design.fit()


def placement_logistic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Placement on degree score, gender and work experience; the model is saved."""
    out_dir = out_dir or new_run_dir(spark, "placement_logistic")
    design, fit = fit_placement(spark, tables_dir)
    design.unpersist()
    G.save_model(fit, spark, os.path.join(out_dir, "model"))
    rows = [(t, b, s, z, p, fit.n, fit.loglik) for t, b, s, z, p in fit.table()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double, n bigint, log_likelihood double")


def placement_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios with profile-likelihood and Wald 95% limits; degree score per 10 points."""
    design, fit = fit_placement(spark, tables_dir)
    effects = {"degree_p": 10.0, "gender_M": 1.0, "workexp_Yes": 1.0}
    limits = design.profile_limits(fit, list(effects))
    design.unpersist()
    rows = []
    for t, u in effects.items():
        b, se = fit.coef(t), fit.se[fit.terms.index(t)]
        lo, hi = limits[t]
        rows.append((t, u, math.exp(u * b), math.exp(u * lo), math.exp(u * hi),
                     math.exp(u * (b - 1.96 * se)), math.exp(u * (b + 1.96 * se))))
    return spark.createDataFrame(rows, "effect string, units double, odds_ratio double, lower double, "
                                       "upper double, wald_lower double, wald_upper double")


def conditional_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios under a degree-by-gender interaction.

    Each effect is a linear combination of coefficients; re-centring the interaction
    column turns it into a single coefficient, whose profile limits are then found."""
    df = _placements(spark, tables_dir)
    d = F.col("degree_p").cast("double")
    g = (F.col("gender") == "M").cast("double")
    w = (F.col("workexp") == "Yes").cast("double")
    cases = [
        ("degree_p per 10", "gender=F", "degree_p", 10.0, d * g),
        ("degree_p per 10", "gender=M", "degree_p", 10.0, d * (g - 1.0)),
        ("gender M vs F", "degree_p=50", "gender_M", 1.0, g * (d - 50.0)),
        ("gender M vs F", "degree_p=70", "gender_M", 1.0, g * (d - 70.0)),
    ]
    terms = {"intercept": F.lit(1.0), "degree_p": d, "gender_M": g, "workexp_Yes": w}
    for k, case in enumerate(cases):
        terms[f"interaction_{k}"] = case[4]
    design = G.Design(df, placed(), terms)
    specs = [G.ModelSpec([0, 1, 2, 4 + k, 3]) for k in range(len(cases))]
    fits = design.fit_many(specs)
    limits = design.profile_limits_many([(f, case[2]) for f, case in zip(fits, cases)])
    design.unpersist()
    rows = []
    for (effect, at, term, units, _), fit, (lo, hi) in zip(cases, fits, limits):
        rows.append((effect, at, math.exp(units * fit.coef(term)), math.exp(units * lo), math.exp(units * hi)))
    return spark.createDataFrame(rows, "effect string, at string, odds_ratio double, lower double, upper double")


def backward_eliminate(spark: SparkSession, tables_dir: str, stay: float = 0.10) -> DataFrame:
    """Backward elimination by Wald p-values; main effects stay while an interaction uses them."""
    design = G.Design(_placements(spark, tables_dir), placed(), placement_terms(interactions=True))
    start = [t for t in design.names]
    current = list(start)
    steps = [(0, None, None)]
    step = 0
    while True:
        fit = design.fit(current)
        pvals = {t: p for t, _, _, _, p in fit.table()}
        inters = [t for t in current if ":" in t]
        protected = {part for t in inters for part in t.split(":")}
        eligible = [t for t in current if t != "intercept" and t not in protected]
        if not eligible:
            break
        worst = max(eligible, key=lambda t: (pvals[t], t))
        if not (pvals[worst] >= stay):
            break
        step += 1
        steps.append((step, worst, float(pvals[worst])))
        current.remove(worst)
    design.unpersist()
    final_terms = ",".join(t for t in start if t in current)
    rows = [(s, r, p, None) for s, r, p in steps] + [(-1, None, None, final_terms)]
    return spark.createDataFrame(rows, "step int, removed string, p_value double, terms string")


def score_placements(fit: G.LogitFit, df: DataFrame) -> DataFrame:
    eta = G.linear_predictor(fit, placement_terms())
    return df.select("sl_no", eta.alias("eta")).withColumn("probability", G.sigmoid(F.col("eta"))).withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int"))


def score_logistic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits and saves the placement model, then restores it in a separate step and scores."""
    out_dir = out_dir or new_run_dir(spark, "score_logistic")
    path = os.path.join(out_dir, "model")
    design, fit = fit_placement(spark, tables_dir)
    design.unpersist()
    G.save_model(fit, spark, path)
    restored = G.load_model(spark, path)
    return score_placements(restored, _placements(spark, tables_dir))


def top_scored(spark: SparkSession, tables_dir: str, min_p: float = 0.30, n: int = 3) -> DataFrame:
    """Rows at or above ``min_p`` whose probability rank is at most ``n``, ties kept.

    The n-th highest probability is found with a distributed top-n; every row at or
    above it has rank at most n, so only those few rows are ranked."""
    scored = score_logistic(spark, tables_dir).where(F.col("probability") >= min_p)
    top = scored.orderBy(F.col("probability").desc()).limit(n).select("probability").collect()
    if not top:
        return spark.createDataFrame([], "sl_no bigint, probability double, rank int")
    threshold = top[-1][0]
    kept = scored.where(F.col("probability") >= threshold)
    w = Window.orderBy(F.col("probability").desc())
    return kept.select("sl_no", "probability", F.rank().over(w).cast("int").alias("rank"))


def one_way_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.one_way_anova(_placements(spark, tables_dir), "salary", FACTORS)


def levene_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.levene_test(_placements(spark, tables_dir), "salary", FACTORS)


def correlate_with(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.correlate_with(_placements(spark, tables_dir), "salary", SCORES)


def best_correlations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return ST.best_correlations(_placements(spark, tables_dir), SCORES + ["salary"], k)


def crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab_op(_placements(spark, tables_dir), "status", "workexp")


def _sorted_two_by_two(df: DataFrame, a: str, b: str) -> tuple[int, int, int, int]:
    a_levels = sorted(r[0] for r in df.select(a).distinct().collect() if r[0] is not None)
    b_levels = sorted(r[0] for r in df.select(b).distinct().collect() if r[0] is not None)
    if len(a_levels) != 2 or len(b_levels) != 2:
        raise ValueError("a 2x2 table needs exactly two levels on each side")
    first_a, first_b = a_levels[0], b_levels[0]
    counts = df.agg(
        F.count_if((F.col(a) == first_a) & (F.col(b) == first_b)),
        F.count_if((F.col(a) == first_a) & (F.col(b) == b_levels[1])),
        F.count_if((F.col(a) == a_levels[1]) & (F.col(b) == first_b)),
        F.count_if((F.col(a) == a_levels[1]) & (F.col(b) == b_levels[1]))).collect()[0]
    return tuple(int(v) for v in counts)


def chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _sorted_two_by_two(_placements(spark, tables_dir), "status", "workexp")
    return spark.createDataFrame(ST.chi_square_rows(*counts), "statistic string, value double, df int, p_value double")


def relative_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, b, c, d = ST.two_by_two(_placements(spark, tables_dir), "workexp", "status", "Yes", "Placed")
    return spark.createDataFrame(ST.relative_risk_rows(a, b, c, d),
                                 "measure string, estimate double, lower double, upper double")


def simple_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.simple_regressions(_placements(spark, tables_dir), "salary", SCORES)


def fit_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.fit_diagnostics(_placements(spark, tables_dir), "sl_no", "salary", "mba_p")
