"""Policyholder cross-sell jobs: design columns, the response logistic model with
stepwise selection, deviance table, fit measures, cross-validation and profiling
(table ``policyholders``)."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.functions.distributions import chi2_upper
from quarterlens.operators import glm as G
from quarterlens.operators.scan import exact_sample
from quarterlens.session import new_run_dir, read_table


def _policyholders(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "policyholders")


def design_columns() -> dict[str, Column]:
    """Reference-coded columns: gender 'Male'; vehicle age '< 1 Year' and '> 2 Years'
    against '1-2 Year'; vehicle damage 'Yes'; numeric terms as doubles."""
    dmg = (F.col("vehicle_damage") == "Yes").cast("int")
    return {
        "gender_male": (F.col("gender") == "Male").cast("int"),
        "vehicle_age_lt1": (F.col("vehicle_age") == "< 1 Year").cast("int"),
        "vehicle_age_gt2": (F.col("vehicle_age") == "> 2 Years").cast("int"),
        "vehicle_damage_yes": dmg,
        "age": F.col("age").cast("double"),
        "previously_insured": F.col("previously_insured").cast("double"),
        "annual_premium": F.col("annual_premium").cast("double"),
        "age_x_damage": F.col("age").cast("double") * dmg,
    }


# Model terms grouped as the stepwise search drops them: a categorical's indicators go together.
TERM_GROUPS = {
    "gender": ["gender_male"],
    "age": ["age"],
    "driving_license": ["driving_license"],
    "region_code": ["region_code"],
    "previously_insured": ["previously_insured"],
    "vehicle_age": ["vehicle_age_lt1", "vehicle_age_gt2"],
    "vehicle_damage": ["vehicle_damage_yes"],
    "annual_premium": ["annual_premium"],
    "policy_sales_channel": ["policy_sales_channel"],
    "vintage": ["vintage"],
}


def model_terms() -> dict[str, Column]:
    cols = design_columns()
    terms = {"intercept": F.lit(1.0)}
    for name in ["gender_male", "vehicle_age_lt1", "vehicle_age_gt2", "vehicle_damage_yes", "age",
                 "previously_insured", "annual_premium"]:
        terms[name] = cols[name]
    for name in ["driving_license", "vintage", "region_code", "policy_sales_channel"]:
        terms[name] = F.col(name).cast("double")
    return terms


def training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("response").isNotNull())


def response_design(df: DataFrame, folds: int | None = None, seed: int = 5) -> G.Design:
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(folds)) if folds else None
    return G.Design(training_rows(df), F.col("response"), model_terms(), fold)


def insurance_design_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = design_columns()
    return _policyholders(spark, tables_dir).select(
        "id", *[c.alias(n) for n, c in cols.items()
                if n in ("gender_male", "vehicle_age_lt1", "vehicle_age_gt2", "vehicle_damage_yes")],
        *[cols[n].cast("double").alias(n) for n in ("age", "previously_insured", "annual_premium", "age_x_damage")])


def insurance_response_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the response model on labelled rows, saves it and scores the unlabelled rows."""
    out_dir = out_dir or new_run_dir(spark, "insurance_response_model")
    df = _policyholders(spark, tables_dir)
    design = response_design(df)
    fit = design.fit()
    design.unpersist()
    G.save_model(fit, spark, os.path.join(out_dir, "model"))
    eta = G.linear_predictor(fit, model_terms())
    scored = df.where(F.col("response").isNull()).select("id", eta.alias("eta")).withColumn(
        "probability", G.sigmoid(F.col("eta"))).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    scored.write.mode("overwrite").parquet(os.path.join(out_dir, "scores"))
    return spark.createDataFrame(fit.table(), "term string, estimate double, std_error double, z_value double, "
                                              "p_value double")


def insurance_step_aic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backward stepwise removal of term groups while AIC falls; candidates of a step share passes.

    Only the candidate with the least AIC is fitted to the end."""
    design = response_design(_policyholders(spark, tables_dir))
    current = dict(TERM_GROUPS)
    fit = design.fit()
    rows = [(0, None, fit.aic)]
    step = 0
    while current:
        names = list(current)
        specs, starts = [], []
        for g in names:
            keep, start = fit.without(current[g])
            specs.append(G.ModelSpec([design.index(t) for t in keep]))
            starts.append(start)
        cands = design.fit_many(specs, starts, beat=fit.aic)
        best_i = min((i for i in range(len(names)) if cands[i]), key=lambda i: (cands[i].aic, names[i]), default=None)
        if best_i is None or cands[best_i].aic >= fit.aic:
            break
        step += 1
        fit = cands[best_i]
        rows.append((step, names[best_i], fit.aic))
        del current[names[best_i]]
    design.unpersist()
    return spark.createDataFrame(rows, "step int, removed string, aic double")


def _fitted(spark, tables_dir):
    df = _policyholders(spark, tables_dir)
    design = response_design(df)
    fit = design.fit()
    design.unpersist()
    return df, fit


def confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, fit = _fitted(spark, tables_dir)
    p = G.sigmoid(G.linear_predictor(fit, model_terms()))
    scored = training_rows(df).select(F.col("response").alias("y"), (p > 0.5).cast("int").alias("yhat"))
    r = scored.agg(F.count_if((F.col("y") == 1) & (F.col("yhat") == 1)).alias("tp"),
                   F.count_if((F.col("y") == 0) & (F.col("yhat") == 1)).alias("fp"),
                   F.count_if((F.col("y") == 0) & (F.col("yhat") == 0)).alias("tn"),
                   F.count_if((F.col("y") == 1) & (F.col("yhat") == 0)).alias("fn")).collect()[0]
    tp, fp, tn, fn = (int(r[k]) for k in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn

    def ratio(a, b):
        return a / b if b else None

    acc = ratio(tp + tn, n)
    pe = ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n) if n else None
    kappa = ratio(acc - pe, 1 - pe) if acc is not None and pe is not None and pe != 1 else None
    return spark.createDataFrame([(tp, fp, tn, fn, acc, kappa, ratio(tp, tp + fn), ratio(tn, tn + fp))],
                                 "tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, kappa double, "
                                 "sensitivity double, specificity double")


def pseudo_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, fit = _fitted(spark, tables_dir)
    r = training_rows(df).agg(F.count(F.lit(1)).alias("n"), F.avg("response").alias("ybar")).collect()[0]
    n, ybar = int(r["n"]), float(r["ybar"])
    ll_null = n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if 0 < ybar < 1 else 0.0
    ll = fit.loglik
    g2 = 2 * (ll - ll_null)
    mcf = 1 - ll / ll_null if ll_null else None
    cox = 1 - math.exp(-g2 / n)
    nag = cox / (1 - math.exp(2 * ll_null / n)) if ll_null else None
    return spark.createDataFrame([(n, ll, ll_null, g2, mcf, cox, nag)],
                                 "n bigint, ll_model double, ll_null double, g2 double, mcfadden double, "
                                 "cox_snell double, nagelkerke double")


DEVIANCE_ORDER = ["gender", "age", "driving_license", "region_code", "previously_insured", "vehicle_age",
                  "vehicle_damage", "annual_premium", "policy_sales_channel", "vintage"]


def deviance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequential deviance as each term group enters; all nested models fit together."""
    design = response_design(_policyholders(spark, tables_dir))
    active = ["intercept"]
    specs = [G.ModelSpec([design.index("intercept")])]
    for g in DEVIANCE_ORDER:
        active = active + TERM_GROUPS[g]
        specs.append(G.ModelSpec([design.index(t) for t in active]))
    fits = design.fit_many(specs)
    design.unpersist()
    rows = [(0, "intercept", None, None, -2 * fits[0].loglik, None)]
    for i, g in enumerate(DEVIANCE_ORDER, start=1):
        dfree = len(TERM_GROUPS[g])
        drop = -2 * fits[i - 1].loglik + 2 * fits[i].loglik
        rows.append((i, g, dfree, drop, -2 * fits[i].loglik, chi2_upper(max(drop, 0.0), dfree)))
    return spark.createDataFrame(rows, "position int, term string, df int, deviance_drop double, "
                                       "residual_deviance double, p_value double")


def insurance_cross_validate(spark: SparkSession, tables_dir: str, folds: int = 10) -> DataFrame:
    """k-fold RMSE, R² and MAE of held-out probabilities; all fold models fit in shared passes."""
    df = _policyholders(spark, tables_dir)
    design = response_design(df, folds=folds)
    all_terms = [design.index(t) for t in design.names]
    fits = design.fit_many([G.ModelSpec(all_terms, holdout_fold=k) for k in range(folds)])
    eta = None
    for k, fit in enumerate(fits):
        e = F.lit(0.0)
        for pos, b in zip(all_terms, fit.beta):
            e = e + F.lit(float(b)) * F.col(f"x{pos}")
        eta = F.when(F.col("fold") == k, e) if eta is None else eta.when(F.col("fold") == k, e)
    held = design.df.select("fold", "y", G.sigmoid(eta).alias("p"))
    per = held.groupBy("fold").agg(
        F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2)).alias("rmse"),
        (1 - F.sum((F.col("y") - F.col("p")) ** 2) / (F.var_pop("y") * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"))
    out = per.agg(*[f(c).alias(f"{c}_{s}") for c in ("rmse", "r2", "mae")
                    for s, f in (("mean", F.avg), ("sd", F.stddev_samp))])
    out = out.withColumn("folds", F.lit(folds))
    result = out.collect()
    design.unpersist()
    return spark.createDataFrame(result, out.schema)


def effect_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probability with a 95% band over ages 20..85, per vehicle damage level;
    other terms at their training means."""
    df, fit = _fitted(spark, tables_dir)
    terms = model_terms()
    means = training_rows(df).agg(*[F.avg(c).alias(n) for n, c in terms.items()]).collect()[0].asDict()
    rows = []
    for damage in ("No", "Yes"):
        for age in range(20, 86):
            x = dict(means)
            x["age"] = float(age)
            x["vehicle_damage_yes"] = 1.0 if damage == "Yes" else 0.0
            v = np.array([x[t] for t in fit.terms])
            eta = float(v @ fit.beta)
            se = float(math.sqrt(max(v @ fit.cov @ v, 0.0)))
            sig = lambda e: 1 / (1 + math.exp(-e))
            rows.append((damage, age, sig(eta), sig(eta - 1.96 * se), sig(eta + 1.96 * se)))
    return spark.createDataFrame(rows, "vehicle_damage string, age int, probability double, lower double, upper double")


def encode_levels(spark: SparkSession, tables_dir: str, cols: tuple[str, ...] = ("gender", "vehicle_age",
                                                                                  "vehicle_damage")) -> DataFrame:
    df = _policyholders(spark, tables_dir)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                                        for c in cols]))).where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    # Ranks run over one row per distinct level of a column.
    w = Window.partitionBy("column_name").orderBy("level")
    return counts.select("column_name", "level", F.row_number().over(w).cast("int").alias("code"), "n")


def random_split(spark: SparkSession, tables_dir: str, rate: float = 0.7, seed: int = 42) -> DataFrame:
    df = _policyholders(spark, tables_dir).select("id")
    return exact_sample(df, [], "id", rate, seed, "selected")


def response_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _policyholders(spark, tables_dir)
    out = df.groupBy("region_code", "policy_sales_channel").agg(
        F.count(F.lit(1)).alias("n"), F.count("response").alias("n_labelled"),
        F.count_if(F.col("response") == 1).alias("n_responded"), F.avg("annual_premium").alias("mean_premium"))
    return out.select("region_code", "policy_sales_channel", "n", "n_labelled", "n_responded",
                      F.when(F.col("n_labelled") > 0, F.col("n_responded") / F.col("n_labelled")).alias("rate"),
                      "mean_premium")


def premium_quantiles_by_region(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per region (rank error at most n/accuracy) with exact counts."""
    qs = [0.25, 0.5, 0.75, 0.99]
    df = _policyholders(spark, tables_dir)
    out = df.groupBy("region_code").agg(
        F.count("annual_premium").alias("n"),
        F.percentile_approx("annual_premium", qs, accuracy).alias("_v"))
    return out.select("region_code", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                           F.col("_v").alias("value"))), "n").select(
        "region_code", F.col("q").cast("double"), F.col("value").cast("double"), "n")


def approx_distinct_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    df = _policyholders(spark, tables_dir)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)],
                 *[F.approx_count_distinct(c, rsd).alias(f"d_{i}") for i, c in enumerate(df.columns)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").cast("bigint").alias("null_count"),
                 F.col(f"d_{i}").cast("bigint").alias("approx_distinct")) for i, c in enumerate(df.columns)])))


def smooth_curve(spark: SparkSession, tables_dir: str, x: str = "age", y: str = "response",
                 points: int = 50) -> DataFrame:
    """Local-linear Gaussian-kernel smooth of ``y`` against ``x`` on an even grid.

    Rows are first reduced to one row per distinct x (count and sum of y), so the
    grid fan-out costs distinct-x rows, not table rows."""
    df = training_rows(_policyholders(spark, tables_dir)).select(F.col(x).cast("double").alias("x"),
                                                                 F.col(y).cast("double").alias("y"))
    s = df.agg(F.min("x"), F.max("x"), F.stddev_samp("x"), F.count("x")).collect()[0]
    lo, hi, sd, n = s[0], s[1], s[2], s[3]
    h = 1.06 * sd * n ** (-0.2) if sd else 1.0
    step = (hi - lo) / (points - 1)
    grid = F.array(*[F.struct(F.lit(i + 1).alias("point"), F.lit(lo + i * step).alias("g")) for i in range(points)])
    by_x = df.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"))
    w = F.col("c") * F.exp(-(((F.col("x") - F.col("g")) / F.lit(h)) ** 2) / 2)
    d = F.col("x") - F.col("g")
    sums = by_x.select("x", "c", "sy", F.inline(grid)).groupBy("point", "g").agg(
        F.sum(w).alias("s0"), F.sum(w * d).alias("s1"), F.sum(w * d * d).alias("s2"),
        F.sum(F.col("sy") * F.exp(-(((F.col("x") - F.col("g")) / F.lit(h)) ** 2) / 2)).alias("t0"),
        F.sum(F.col("sy") * F.exp(-(((F.col("x") - F.col("g")) / F.lit(h)) ** 2) / 2) * d).alias("t1"))
    det = F.col("s0") * F.col("s2") - F.col("s1") ** 2
    fit = F.when(det > 0, (F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1")) / det).otherwise(
        F.col("t0") / F.col("s0"))
    return sums.select("point", F.col("g").alias(x), fit.alias("smoothed"), F.lit(h).alias("bandwidth"))
