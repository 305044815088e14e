"""Forecasting across all panel series: differences, splits, autocorrelation, unit-root
tests, ARIMA fits and forecasts, and a trend-plus-season benchmark.

Series come from the filing panel as one row per (entity, item) with its non-null
values in period order. Column-expressible statistics (differences, splits, ACF)
stay in Spark SQL; per-series model fits run in ``mapInPandas`` over those rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.columns import lagged_products, let, total
from quarterlens.operators import tsmodels as TS
from quarterlens.plans.filings import FilingInputs


def nonnull_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(entity, item, periods, xs): the non-null values of each panel series in period order."""
    inputs = FilingInputs(spark, tables_dir)
    s = inputs.panel_series()
    z = F.filter(F.arrays_zip(inputs.calendar.array().alias("p"), F.col("vals").alias("x")),
                 lambda e: e["x"].isNotNull())
    return s.select("entity", "item", F.transform(z, lambda e: e["p"]).alias("periods"),
                    F.transform(z, lambda e: e["x"]).alias("xs"))


def series_difference(spark: SparkSession, tables_dir: str, d: int = 1) -> DataFrame:
    s = nonnull_series(spark, tables_dir)
    if d == 1:
        diff = lambda i: F.element_at("xs", i) - F.element_at("xs", i - 1)
    elif d == 2:
        diff = lambda i: F.element_at("xs", i) - 2 * F.element_at("xs", i - 1) + F.element_at("xs", i - 2)
    else:
        raise ValueError("d must be 1 or 2")
    pts = F.transform(F.sequence(F.lit(d + 1), F.greatest(F.size("xs"), F.lit(d + 1))),
                      lambda i: F.struct(F.element_at("periods", i).alias("period"), diff(i).alias("diff_value")))
    return s.where(F.size("xs") > d).select("entity", "item", F.inline(pts))


def series_time_split(spark: SparkSession, tables_dir: str, rate: float = 0.8) -> DataFrame:
    s = nonnull_series(spark, tables_dir).where(F.size("xs") > 0)
    cut = F.floor(F.size("xs") * F.lit(rate))
    pts = F.transform(F.sequence(F.lit(1), F.size("xs")), lambda i: F.struct(
        F.element_at("periods", i).alias("period"), F.element_at("xs", i).alias("value"),
        i.alias("position"), F.when(i <= cut, "train").otherwise("test").alias("part")))
    return s.select("entity", "item", F.inline(pts)).select(
        "entity", "item", "period", "value", F.col("position").cast("int"), "part")


def acf_arrays(s: DataFrame, lags: int = 10) -> DataFrame:
    """Adds ``acf`` (array, index k-1 = lag k) for k < n; null entries for constant series."""
    n = F.size("xs")

    def shares(e: Column) -> Column:
        return let(lagged_products(e, 0), lambda c0: F.array(*(lagged_products(e, k) / c0 for k in range(1, lags + 1))))

    found = let(total(F.col("xs")) / n, lambda m: let(F.transform("xs", lambda x: x - m), shares))
    acf = F.when(F.array_min("xs") < F.array_max("xs"), found).otherwise(F.array(*[F.lit(None).cast("double")] * lags))
    return s.withColumn("n", n).withColumn("acf", acf)


def series_acf(spark: SparkSession, tables_dir: str, lags: int = 10) -> DataFrame:
    s = acf_arrays(nonnull_series(spark, tables_dir).where(F.size("xs") > 0), lags)
    rows = F.transform(F.sequence(F.lit(1), F.lit(lags)), lambda k: F.struct(
        k.alias("lag"), F.element_at("acf", k).alias("acf"),
        (1.96 * F.sqrt((1 + 2 * F.aggregate(F.slice("acf", 1, k - 1), F.lit(0.0), lambda a, v: a + v * v))
                       / F.col("n"))).alias("band")))
    out = s.select("entity", "item", "n", F.inline(rows)).where(F.col("lag") < F.col("n"))
    return out.select("entity", "item", F.col("lag").cast("int"), "acf",
                      F.when(F.col("acf").isNotNull(), F.col("band")).alias("band"), F.col("n").cast("int"))


def series_pacf(spark: SparkSession, tables_dir: str, lags: int = 10) -> DataFrame:
    s = acf_arrays(nonnull_series(spark, tables_dir).where(F.size("xs") > 0), lags).select(
        "entity", "item", "n", "acf")

    def run(batches):
        for b in batches:
            out = []
            for ent, item, n, acf in zip(b["entity"], b["item"], b["n"], b["acf"]):
                usable = [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
                          for v in list(acf)[: max(0, min(lags, int(n) - 1))]]
                for k, v in enumerate(TS.pacf_from_acf(usable), start=1):
                    out.append((ent, item, k, v, 1.96 / math.sqrt(n)))
            yield pd.DataFrame(out, columns=["entity", "item", "lag", "pacf", "band"])

    return s.mapInPandas(run, "entity bigint, item string, lag int, pacf double, band double")


def adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = nonnull_series(spark, tables_dir).select("entity", "item", "xs")

    def run(batches):
        for b in batches:
            out = []
            for ent, item, xs in zip(b["entity"], b["item"], b["xs"]):
                stat, lag, p = TS.adf(np.asarray(xs, dtype=float))
                out.append((ent, item, stat, lag, p, bool(p is not None and p < 0.05)))
            yield pd.DataFrame(out, columns=["entity", "item", "adf_stat", "used_lag", "p_value", "stationary"])

    return s.mapInPandas(run, "entity bigint, item string, adf_stat double, used_lag int, p_value double, "
                              "stationary boolean")


#: KPSS statistic above which a series is not level-stationary, at the 5 % level.
KPSS_LIMIT = 0.463


def kpss_statistic(xs: Column) -> Column:
    """KPSS statistic for level stationarity: squared running sums of the deviations from the mean, over the
    long-run variance with Bartlett weights and floor(3 sqrt(n) / 13) lags."""
    n = F.size(xs)
    lags = F.floor(3 * F.sqrt(n) / 13).cast("int")

    def of_deviations(e: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("t"))
        sums = F.aggregate(e, start, lambda a, x: F.struct((a["s"] + x).alias("s"), (a["t"] + (a["s"] + x) * (a["s"] + x)).alias("t")))["t"]
        weighted = F.transform(F.sequence(F.lit(1), F.greatest(lags, F.lit(1))), lambda j: (1 - j / (lags + 1)) * lagged_products(e, j))
        variance = lagged_products(e, 0) + F.when(lags > 0, 2 * total(weighted)).otherwise(0.0)
        return sums / (n * variance)

    return let(total(xs) / n, lambda m: let(F.transform(xs, lambda x: x - m), of_deviations))


def kpss_orders(s: DataFrame) -> DataFrame:
    """Smallest differencing order up to 2 that makes each series (``xs``) level-stationary.

    A difference whose values are all equal, up to rounding, or with fewer than two values counts as
    stationary and has no statistic. Where no order will do, ``d`` is 2 and ``stationary_found`` false."""
    difference = lambda x: F.zip_with(F.slice(x, F.lit(2), F.greatest(F.size(x) - 1, F.lit(0))), F.slice(x, F.lit(1), F.greatest(F.size(x) - 1, F.lit(0))), lambda a, b: a - b)
    rounding = F.coalesce(F.array_max(F.transform("xs", lambda x: F.abs(x))), F.lit(0.0)) * 1e-14
    out = s.withColumn("_x0", F.col("xs")).withColumn("_x1", difference(F.col("_x0"))).withColumn("_x2", difference(F.col("_x1")))
    for d in range(3):
        x = F.col(f"_x{d}")
        out = out.withColumn(f"_k{d}", F.when((F.size(x) > 1) & (F.array_max(x) - F.array_min(x) > rounding), kpss_statistic(x)))
    fine = lambda d: F.coalesce(F.col(f"_k{d}") <= KPSS_LIMIT, F.lit(True))
    one = lambda d: F.struct(F.lit(d).alias("d"), F.col(f"_k{d}").alias("kpss_stat"), fine(d).alias("stationary_found"))
    chosen = F.when(fine(0), one(0)).when(fine(1), one(1)).otherwise(one(2))
    return out.withColumn("_one", chosen).select("entity", "item", "_one.*")


def kpss_differencing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differencing order of every panel series by the KPSS test, as the automatic choice of a model needs."""
    return kpss_orders(nonnull_series(spark, tables_dir))


def choose_differencing(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = nonnull_series(spark, tables_dir).select("entity", "item", "xs")

    def run(batches):
        for b in batches:
            out = []
            for ent, item, xs in zip(b["entity"], b["item"], b["xs"]):
                x = np.asarray(xs, dtype=float)
                chosen, found = 2, False
                for d in range(3):
                    _, _, p = TS.adf(TS.difference(x, d))
                    if p is not None and p < 0.05:
                        chosen, found = d, True
                        break
                out.append((ent, item, chosen, found))
            yield pd.DataFrame(out, columns=["entity", "item", "d", "stationary_found"])

    return s.mapInPandas(run, "entity bigint, item string, d int, stationary_found boolean")


# ------------------------------------------------------------------------------------
# ARIMA review
# ------------------------------------------------------------------------------------

MANUAL_ORDER = (0, 2, 1)


def _split(xs, rate=0.8):
    x = np.asarray(xs, dtype=float)
    cut = int(math.floor(len(x) * rate))
    return x[:cut], x[cut:]


def _manual(trains: list[np.ndarray]) -> list[dict | None]:
    return TS.fit_arimas(trains, MANUAL_ORDER)


def _model_rows(spark, tables_dir, per_series, schema: str, *models) -> DataFrame:
    """Rows of ``per_series`` for each series. Each of ``models`` fits the training parts of a batch of series at
    once, and ``per_series`` gets the series' own fits. Series are small but their models take long, so they are dealt
    evenly over all cores instead of by their bytes."""
    parts = 2 * spark.sparkContext.defaultParallelism
    s = nonnull_series(spark, tables_dir).select("entity", "item", "periods", "xs").repartition(parts, "entity", "item")
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run(batches):
        for b in batches:
            out = []
            series = [np.asarray(xs, dtype=float) for xs in b["xs"]]
            fits = [fit([_split(x)[0] for x in series]) for fit in models]
            for ent, item, periods, x, *own in zip(b["entity"], b["item"], b["periods"], series, *fits):
                out.extend(per_series(ent, item, list(periods), x, *own))
            yield pd.DataFrame(out, columns=cols)

    return s.mapInPandas(run, schema)


def fit_arima(spark: SparkSession, tables_dir: str, order: tuple[int, int, int] = MANUAL_ORDER) -> DataFrame:
    """ARIMA of a given order on each series' training part (first 80%)."""
    def per(ent, item, periods, x, f):
        train, _ = _split(x)
        if f is None:
            return [(ent, item, str(order), None, None, None, None, None, len(train), "too short")]
        return [(ent, item, str(order), [float(v) for v in f["ar"]], [float(v) for v in f["ma"]], f["sigma2"],
                 f["llf"], f["aic"], len(train), "ok")]

    return _model_rows(spark, tables_dir, per, "entity bigint, item string, arima_order string, ar array<double>, "
                                                "ma array<double>, sigma2 double, loglik double, aic double, "
                                                "n_train int, status string", lambda trains: TS.fit_arimas(trains, order))


def auto_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order per series: d by KPSS, then p and q (p + q <= 5) by least AIC."""
    def per(ent, item, periods, x, f):
        train, _ = _split(x)
        if len(train) < 4 or f is None:
            return [(ent, item, None, None, None, None, "too short")]
        p, d, q = f["order"]
        return [(ent, item, p, d, q, f["aic"], "ok")]

    return _model_rows(spark, tables_dir, per, "entity bigint, item string, p int, d int, q int, aic double, "
                                                "status string", TS.auto_orders)


def _forecast_rows(ent, item, periods, x, manual, auto, alpha=0.05):
    train, test = _split(x)
    rows = []
    if len(test) == 0 or len(train) < 4:
        return rows
    for name, f in (("manual", manual), ("auto", auto)):
        if f is None or not math.isfinite(f["sigma2"]):
            continue
        mean, lo, hi = TS.forecast(f, len(test), alpha)
        for i in range(len(test)):
            rows.append((ent, item, name, str(f["order"]), periods[len(train) + i], i + 1, float(test[i]),
                         float(mean[i]), float(lo[i]), float(hi[i])))
    return rows


FORECAST_SCHEMA = ("entity bigint, item string, model string, arima_order string, period date, step int, "
                   "actual double, forecast double, lower_bound double, upper_bound double")


def arima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point forecasts and 95% bounds over each series' held-out periods, manual and automatic orders."""
    return _model_rows(spark, tables_dir, _forecast_rows, FORECAST_SCHEMA, _manual, TS.auto_orders)


def forecast_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = arima_forecast(spark, tables_dir)
    return fc.groupBy("entity", "item", "model").agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
                                                     F.count(F.lit(1)).alias("n_test"))


def off_trend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is the latest held-out value strictly outside its interval (last step of the forecast)?"""
    fc = arima_forecast(spark, tables_dir)
    last = fc.groupBy("entity", "item", "model").agg(F.max_by(F.struct("period", "actual", "lower_bound", "upper_bound"),
                                                              "step").alias("l"))
    return last.select("entity", "item", "model", F.col("l.period").alias("period"), F.col("l.actual").alias("actual"),
                       F.col("l.lower_bound").alias("lower_bound"), F.col("l.upper_bound").alias("upper_bound"),
                       ((F.col("l.actual") < F.col("l.lower_bound")) | (F.col("l.actual") > F.col("l.upper_bound")))
                       .alias("off_trend"))


def residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ljung-Box (10 lags) and Jarque-Bera on one-step residuals, first residual dropped."""
    def per(ent, item, periods, x, f):
        if f is None:
            return [(ent, item, str(MANUAL_ORDER), None, None, None, None)]
        r = f["resid"][1:]
        lb, lbp = TS.ljung_box(r)
        jb, jbp = TS.jarque_bera(r)
        return [(ent, item, str(MANUAL_ORDER), lb, lbp, jb, jbp)]

    return _model_rows(spark, tables_dir, per, "entity bigint, item string, arima_order string, ljung_box double, "
                                                "ljung_box_p double, jarque_bera double, jarque_bera_p double", _manual)


def forecast_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: differencing by ADF, manual and automatic ARIMA, MAE on the held-out
    quarters and the off-trend verdict of the latest value under the automatic model."""
    def per(ent, item, periods, x, manual, auto):
        rows = _forecast_rows(ent, item, periods, x, manual, auto)
        if not rows:
            return []
        d_adf = 2
        for d in range(3):
            _, _, p = TS.adf(TS.difference(x[: int(math.floor(len(x) * 0.8))], d))
            if p is not None and p < 0.05:
                d_adf = d
                break
        out = []
        for model in ("manual", "auto"):
            mr = [r for r in rows if r[2] == model]
            if not mr:
                continue
            mae = float(np.mean([abs(r[6] - r[7]) for r in mr]))
            last = mr[-1]
            out.append((ent, item, model, last[3], d_adf, mae, last[4], last[6], last[8], last[9],
                        bool(last[6] < last[8] or last[6] > last[9])))
        return out

    return _model_rows(spark, tables_dir, per, "entity bigint, item string, model string, arima_order string, "
                                                "d_adf int, mae double, latest_period date, latest_value double, "
                                                "lower_bound double, upper_bound double, off_trend boolean", _manual, TS.auto_orders)


def seasonal_trend_forecast(spark: SparkSession, tables_dir: str, changepoints: int = 3) -> DataFrame:
    """Piecewise-linear trend plus yearly (4-quarter) Fourier terms, least squares on the
    training part; forecasts compared with the held-out actuals."""
    def per(ent, item, periods, x):
        train, test = _split(x)
        n = len(train)
        if len(test) == 0 or n < 6:
            return []
        t = np.arange(len(x), dtype=float)
        knots = [n * (i + 1) / (changepoints + 1) for i in range(changepoints)]
        cols = [np.ones_like(t), t] + [np.maximum(t - k, 0.0) for k in knots]
        months = np.array([p.month for p in periods], dtype=float)
        ang = 2 * math.pi * months / 12.0
        cols += [np.sin(ang), np.cos(ang)]
        X = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(X[:n], train, rcond=None)
        pred = X[n:] @ beta
        return [(ent, item, periods[n + i], float(test[i]), float(pred[i]), float(abs(test[i] - pred[i])))
                for i in range(len(test))]

    return _model_rows(spark, tables_dir, per, "entity bigint, item string, period date, actual double, "
                                                "forecast double, abs_error double")
