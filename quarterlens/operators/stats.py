"""Statistical tests and simple regressions from distributed sufficient statistics.

Spark aggregates counts, means and (co)variances; p-values are evaluated on the
aggregated rows (one row per factor, predictor or statistic) by Arrow-batched
distribution functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.distributions import chi2_upper, f_upper_udf, t_two_sided_udf
from quarterlens.operators.profile import pair_correlations


def _factor_long(df: DataFrame, y: Column, factors: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
    return df.select(y.cast("double").alias("y"), F.inline(pairs))


def _anova_from_levels(levels: DataFrame) -> DataFrame:
    """One-way ANOVA per factor from per-level (n, mean, var) rows."""
    w = Window.partitionBy("factor")
    staged = levels.withColumn("_n", F.sum("n").over(w)).withColumn(
        "_grand", F.sum(F.col("n") * F.col("mean")).over(w) / F.col("_n"))
    per = staged.groupBy("factor").agg(
        F.count(F.lit(1)).cast("int").alias("n_levels"), F.sum("n").alias("n"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ss_between"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ss_within"))
    per = per.withColumns({"df_between": (F.col("n_levels") - 1).cast("int"),
                           "df_within": (F.col("n") - F.col("n_levels")).cast("bigint")})
    ok = (F.col("df_between") > 0) & (F.col("df_within") > 0) & (F.col("ss_within") > 0)
    f = F.when(ok, (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within")))
    per = per.withColumn("f_value", f)
    return per.withColumn("p_value", F.when(ok, f_upper_udf("f_value", "df_between", "df_within"))).withColumn(
        "r2", F.col("ss_between") / (F.col("ss_between") + F.col("ss_within")))


def one_way_anova(df: DataFrame, y: str, factors: list[str]) -> DataFrame:
    """Sums of squares, F, p and R² of ``y`` for each factor on its own (rows with y)."""
    long = _factor_long(df.where(F.col(y).isNotNull()), F.col(y), factors)
    levels = long.groupBy("factor", "level").agg(F.count("y").alias("n"), F.avg("y").alias("mean"),
                                                 F.var_samp("y").alias("var"))
    return _anova_from_levels(levels).select(
        "factor", "n_levels", F.col("n").cast("bigint"), "ss_between", "ss_within", "df_between", "df_within",
        "f_value", "p_value", "r2")


def levene_test(df: DataFrame, y: str, factors: list[str]) -> DataFrame:
    """Levene's test on squared deviations from the level mean, for each factor."""
    long = _factor_long(df.where(F.col(y).isNotNull()), F.col(y), factors)
    means = long.groupBy("factor", "level").agg(F.avg("y").alias("_m"))
    dev = long.join(means, ["factor", "level"]).select("factor", "level", ((F.col("y") - F.col("_m")) ** 2).alias("d"))
    levels = dev.groupBy("factor", "level").agg(F.count("d").alias("n"), F.avg("d").alias("mean"),
                                                F.var_samp("d").alias("var"))
    return _anova_from_levels(levels).select("factor", F.col("n").cast("bigint"), "df_between", "df_within",
                                             "f_value", "p_value")


def correlate_with(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """Pearson r of ``y`` with each x, with n, t-test p-value and rank by |r|."""
    pairs = pair_correlations(df.select(y, *xs), [y] + xs).where(F.col("column_a") == y)
    t = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("r") ** 2))
    out = pairs.select(F.col("column_b").alias("variable"), "r", "n").withColumn(
        "p_value", F.when((F.col("n") > 2) & (F.abs(F.col("r")) < 1), t_two_sided_udf(t, F.col("n") - 2))
        .when(F.abs(F.col("r")) == 1, F.lit(0.0)))
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), "variable")
    # One row per predictor: the ranking window covers a result-sized table.
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def best_correlations(df: DataFrame, cols: list[str], k: int = 3) -> DataFrame:
    """Each variable's k strongest correlates by |r|, itself (r = 1) first."""
    spark = df.sparkSession
    pairs = pair_correlations(df.select(*cols), cols).select("column_a", "column_b", "r")
    both = pairs.unionByName(pairs.select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "r"))
    selfs = spark.createDataFrame([(c, c, 1.0) for c in cols], "column_a string, column_b string, r double")
    allp = both.unionByName(selfs)
    w = Window.partitionBy("column_a").orderBy(F.abs(F.col("r")).desc_nulls_last(), "column_b")
    return (allp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(F.col("column_a").alias("variable"), "rank", F.col("column_b").alias("partner"), "r"))


def simple_regressions(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """One OLS line of y per predictor, from one pass of regression aggregates."""
    long = df.select(F.col(y).cast("double").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(x).alias("predictor"), F.col(x).cast("double").alias("x")) for x in xs])))
    s = long.groupBy("predictor").agg(
        F.regr_count("y", "x").alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"), F.regr_avgx("y", "x").alias("mx"),
        F.regr_r2("y", "x").alias("r2"))
    sse = F.col("syy") - F.try_divide(F.col("sxy") ** 2, "sxx")
    s2 = F.when(F.col("n") > 2, F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2))
    out = s.withColumns({
        "se_slope": F.sqrt(F.try_divide(s2, F.col("sxx"))),
        "se_intercept": F.sqrt(s2 * (F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.col("mx") ** 2, F.col("sxx")))),
    }).withColumn("t_slope", F.try_divide("slope", "se_slope"))
    return out.select(
        "predictor", F.col("n").cast("bigint"), "intercept", "slope", "se_intercept", "se_slope", "t_slope",
        (F.col("t_slope") ** 2).alias("f_value"),
        t_two_sided_udf(F.col("t_slope"), F.col("n") - 2).alias("p_value"), "r2")


def fit_diagnostics(df: DataFrame, key: str, y: str, x: str) -> DataFrame:
    """Fitted value, residual, leverage, studentized residual and Cook's distance per row."""
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    s = rows.agg(F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("b"), F.regr_intercept(y, x).alias("a"),
                 F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
                 F.regr_avgx(y, x).alias("mx")).collect()[0]
    n, a, b, sxx, mx = s["n"], s["a"], s["b"], s["sxx"], s["mx"]
    sse = s["syy"] - s["sxy"] ** 2 / sxx
    s2 = sse / (n - 2)
    fitted = F.lit(a) + F.lit(b) * F.col(x)
    resid = F.col(y) - fitted
    h = F.lit(1.0 / n) + (F.col(x) - F.lit(mx)) ** 2 / F.lit(sxx)
    student = resid / (F.lit(math.sqrt(s2)) * F.sqrt(1 - h))
    return rows.select(key, fitted.alias("fitted"), resid.alias("residual"), h.alias("leverage"),
                       student.alias("student")).withColumn(
        "cooks_d", F.col("student") ** 2 * F.col("leverage") / (2 * (1 - F.col("leverage"))))


def two_by_two(df: DataFrame, a: str, b: str, a_event, b_event) -> tuple[int, int, int, int]:
    """Counts (a=event & b=event, a=event & not, not & b=event, neither) in one pass."""
    ea, eb = F.col(a) == F.lit(a_event), F.col(b) == F.lit(b_event)
    r = df.agg(F.count_if(ea & eb), F.count_if(ea & ~eb), F.count_if(~ea & eb), F.count_if(~ea & ~eb)).collect()[0]
    return int(r[0]), int(r[1]), int(r[2]), int(r[3])


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def fisher_two_sided(a: int, b: int, c: int, d: int) -> float:
    """Two-sided Fisher exact p: sum of tables with the margins no more likely than observed."""
    r1, c1, n = a + b, a + c, a + b + c + d
    lo, hi = max(0, r1 + c1 - n), min(r1, c1)

    def logp(x):
        return _log_choose(c1, x) + _log_choose(n - c1, r1 - x) - _log_choose(n, r1)

    obs = logp(a)
    total = 0.0
    for x in range(lo, hi + 1):
        lp = logp(x)
        if lp <= obs + 1e-7 * abs(obs) + 1e-12:
            total += math.exp(lp)
    return min(1.0, total)


def chi_square_rows(n11: int, n12: int, n21: int, n22: int) -> list[tuple]:
    """2×2 association statistics; rows and columns in sorted level order."""
    obs = [[n11, n12], [n21, n22]]
    n = n11 + n12 + n21 + n22
    rows_t = [n11 + n12, n21 + n22]
    cols_t = [n11 + n21, n12 + n22]
    exp = [[rows_t[i] * cols_t[j] / n if n else float("nan") for j in range(2)] for i in range(2)]
    pearson = sum((obs[i][j] - exp[i][j]) ** 2 / exp[i][j] for i in range(2) for j in range(2) if exp[i][j] > 0)
    lr = 2 * sum(obs[i][j] * math.log(obs[i][j] / exp[i][j]) for i in range(2) for j in range(2) if obs[i][j] > 0)
    yates = sum((abs(obs[i][j] - exp[i][j]) - 0.5) ** 2 / exp[i][j]
                for i in range(2) for j in range(2) if exp[i][j] > 0)
    denom = math.sqrt(rows_t[0] * rows_t[1] * cols_t[0] * cols_t[1]) if all(rows_t + cols_t) else 0.0
    phi = (n11 * n22 - n12 * n21) / denom if denom else float("nan")
    mh = (n - 1) * phi ** 2 if denom else float("nan")
    out = [("pearson", pearson, 1, chi2_upper(pearson, 1)),
           ("likelihood_ratio", lr, 1, chi2_upper(lr, 1)),
           ("yates", yates, 1, chi2_upper(yates, 1)),
           ("mantel_haenszel", mh, 1, chi2_upper(mh, 1)),
           ("phi", phi, None, None),
           ("cramers_v", abs(phi), None, None),
           ("fisher", None, None, fisher_two_sided(n11, n12, n21, n22))]
    return [(s, _clean(v), d, _clean(p)) for s, v, d, p in out]


def _clean(v):
    if v is None or (isinstance(v, float) and not math.isfinite(v)):
        return None
    return float(v)


def relative_risk_rows(a: int, b: int, c: int, d: int, z: float = 1.96) -> list[tuple]:
    """Odds ratio and the two relative risks with log-scale 95% limits; zero cells give null."""
    def limits(est, var):
        if est is None or var is None or est <= 0 or var < 0:
            return (None, None)
        se = math.sqrt(var)
        return (math.exp(math.log(est) - z * se), math.exp(math.log(est) + z * se))

    rows = []
    if min(a, b, c, d) > 0:
        odds = a * d / (b * c)
        rows.append(("odds_ratio", odds, *limits(odds, 1 / a + 1 / b + 1 / c + 1 / d)))
    else:
        rows.append(("odds_ratio", None, None, None))
    if a > 0 and c > 0:
        rr = (a / (a + b)) / (c / (c + d))
        rows.append(("rr_placed", rr, *limits(rr, 1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))))
    else:
        rows.append(("rr_placed", None, None, None))
    if b > 0 and d > 0:
        rr2 = (b / (a + b)) / (d / (c + d))
        rows.append(("rr_not_placed", rr2, *limits(rr2, 1 / b - 1 / (a + b) + 1 / d - 1 / (c + d))))
    else:
        rows.append(("rr_not_placed", None, None, None))
    return rows
