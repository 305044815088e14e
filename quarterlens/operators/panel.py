"""Filing panel operators: densifying, reporting cadence, variance, breach and outliers.

Design. A filing panel has one value per (entity, item, period) over a calendar of
quarter ends. The calendar is small and bounded (one date per quarter), so it is
collected once and used as literals. Each series is then held as one row whose
``vals`` array is aligned with the calendar; every per-series rule (cadence,
variance, breach, look-back window, normality, outlier score) is a column
expression over that array. A whole review therefore costs one shuffle on the
series key, and a series group never holds more than one value per calendar date,
however skewed the filers are.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlens.functions.distributions import norm_ppf, normal_sf_col
from quarterlens.functions.columns import yes_no

KEYS = ["entity", "item"]
MAX_CALENDAR = 4000

QUARTERLY_ZEROS = "Quarterly with Zeros"
QUARTERLY_NONZEROS = "Quarterly with Non-zeros"
QUARTERLY_NOT_REPORTED = "Quarterly - Not Reported"
SEMI_ZEROS = "Semi-Annually with Zeros"
SEMI_NONZEROS = "Semi-Annually with Non-zeros"
ANNUAL_ZEROS = "Annually with Zeros"
ANNUAL_NONZEROS = "Annually with Non-zeros"
NOT_REPORTED = "Not Reported"


@dataclass(frozen=True)
class Calendar:
    """The sorted distinct report dates of a panel; ``current`` is the latest."""

    dates: tuple[dt.date, ...]

    @classmethod
    def of(cls, df: DataFrame, col: str = "period") -> "Calendar":
        rows = df.where(F.col(col).isNotNull()).select(col).distinct().limit(MAX_CALENDAR + 1).collect()
        if len(rows) > MAX_CALENDAR:
            raise ValueError(f"more than {MAX_CALENDAR} distinct report dates; not a quarterly calendar")
        if not rows:
            raise ValueError("the panel has no report dates")
        return cls(tuple(sorted(r[0] for r in rows)))

    @property
    def n(self) -> int:
        return len(self.dates)

    @property
    def current(self) -> dt.date:
        return self.dates[-1]

    @property
    def previous(self) -> dt.date | None:
        return self.dates[-2] if self.n > 1 else None

    def array(self) -> Column:
        return F.array(*[F.lit(d) for d in self.dates])

    # 1-based positions into ``vals``
    def prior_idx(self) -> list[int]:
        return list(range(1, self.n))

    def recent_idx(self, k: int = 8) -> list[int]:
        return list(range(max(1, self.n - k), self.n))

    def quarterly_baseline_idx(self) -> list[int]:
        return self.recent_idx(12)

    def _months_baseline(self, months: tuple[int, ...]) -> list[int]:
        chosen = [i + 1 for i, d in enumerate(self.dates) if d.month in months][-10:]
        return [i for i in chosen if i != self.n]

    def semi_baseline_idx(self) -> list[int]:
        return self._months_baseline((6, 12))

    def annual_baseline_idx(self) -> list[int]:
        return self._months_baseline((12,))


def _at(vals: Column, i: int) -> Column:
    return F.element_at(vals, i)


def _contiguous(idx: list[int]) -> bool:
    return bool(idx) and idx == list(range(idx[0], idx[-1] + 1))


def _pick(vals: Column, idx: list[int]) -> Column:
    if not idx:
        return F.array().cast("array<double>")
    if _contiguous(idx) and len(idx) > 12:
        return F.slice(vals, idx[0], len(idx))
    return F.array(*[_at(vals, i) for i in idx])


def _nonnull(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _sum_skip_null(vals: Column, idx: list[int]) -> Column:
    if len(idx) > 12:
        return F.aggregate(_pick(vals, idx), F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    return reduce(lambda a, b: a + b, [F.coalesce(_at(vals, i), F.lit(0.0)) for i in idx], F.lit(0.0))


def _count(vals: Column, idx: list[int], cond) -> Column:
    return reduce(lambda a, b: a + b, [F.when(cond(_at(vals, i)), 1).otherwise(0) for i in idx], F.lit(0))


# --------------------------------------------------------------------------------------
# Building series rows
# --------------------------------------------------------------------------------------

def _first_by_period(col: str) -> Column:
    """First non-null value of ``col`` in period order, latest update first within a period."""
    key = F.struct(F.col("period"), (-F.unix_date(F.col("last_update"))).alias("lu"), F.col(col).alias("v"))
    return F.min(F.when(F.col(col).isNotNull(), key)).getField("v")


def series_from_typed(typed_rows: DataFrame, calendar: Calendar, excluded: DataFrame | None = None,
                      with_metadata: bool = True) -> DataFrame:
    """Typed filing rows to one row per (entity, item) with a calendar-aligned ``vals`` array.

    Amendments resolve per period: the latest ``last_update`` wins, then the greater
    value with null lowest, so exact repeats count once. Metadata columns take their
    first non-null value in period order. ``excluded`` marks items on the exclusion
    list (a small table of codes, joined with a size check).
    """
    rank = F.struct(F.col("last_update"), F.col("value").isNotNull().alias("present"), F.col("value"))
    aggs = [F.collect_list(F.struct(F.col("period").alias("p"), rank.alias("k"))).alias("entries")]
    if with_metadata:
        aggs += [_first_by_period(c).alias(c) for c in ("schedule", "line_number", "definition")]
    grouped = typed_rows.groupBy(*KEYS).agg(*aggs)
    vals = F.transform(
        calendar.array(),
        lambda d: F.array_max(F.transform(F.filter("entries", lambda e: e["p"] == d), lambda e: e["k"]))["value"],
    )
    out = grouped.withColumn("vals", vals).drop("entries")
    if excluded is not None:
        out = out.join(excluded.withColumnRenamed("excluded_item", "item").withColumn("excluded", F.lit(True)), "item", "left")
        out = out.withColumn("excluded", F.coalesce(F.col("excluded"), F.lit(False)))
    else:
        out = out.withColumn("excluded", F.lit(False))
    return out


def series_from_panel(panel: DataFrame, calendar: Calendar) -> DataFrame:
    """Long panel rows (entity, item, period, value) back to series rows."""
    grouped = panel.groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "value"))).alias("m"))
    return grouped.select(*KEYS, F.transform(calendar.array(), lambda d: F.try_element_at("m", d)).alias("vals"))


def panel_from_series(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Series rows to the dense long panel: one row per series and calendar date."""
    cal = calendar.array()
    return series.select(*KEYS, F.posexplode("vals").alias("pos", "value")).select(
        *KEYS, F.element_at(cal, F.col("pos") + 1).alias("period"), F.col("value").cast("double"))


# --------------------------------------------------------------------------------------
# Per-series rules (column expressions over ``vals``)
# --------------------------------------------------------------------------------------

def cadence_label(vals: Column, cal: Calendar) -> Column:
    """One of seven reporting patterns from the eight dates before the current one."""
    recent = cal.recent_idx(8)
    prior = cal.prior_idx()
    zero_like = (_sum_skip_null(vals, prior) == 0) | (_sum_skip_null(vals, recent) == 0)
    nulls = _count(vals, recent, lambda v: v.isNull())
    present = _count(vals, recent, lambda v: v.isNotNull())
    dec = [i for i in recent if cal.dates[i - 1].month == 12]
    semi = [i for i in recent if cal.dates[i - 1].month in (6, 12)]
    dec_zeros = _count(vals, dec, lambda v: v == 0)
    semi_zeros = _count(vals, semi, lambda v: v == 0)
    latest_recent = _at(vals, recent[-1]) if recent else F.lit(None).cast("double")
    return (
        F.when(zero_like & (nulls == 0), QUARTERLY_ZEROS)
        .when(zero_like & (nulls == 6) & (dec_zeros == 2), ANNUAL_ZEROS)
        .when(zero_like & (nulls == 4) & (semi_zeros == 4), SEMI_ZEROS)
        .when(zero_like, QUARTERLY_NOT_REPORTED)
        .when((present == 8) & (latest_recent == 0), QUARTERLY_ZEROS)
        .when(present == 2, ANNUAL_NONZEROS)
        .when(present == 4, SEMI_NONZEROS)
        .otherwise(QUARTERLY_NONZEROS)
    )


def breach_flag(label: Column, x: Column, cal: Calendar) -> Column:
    """Does the current value ``x`` break the pattern of its cadence label?"""
    month = cal.current.month
    semi_due = month in (6, 12)
    annual_due = month == 12
    due = (
        label.startswith("Quarterly with")
        | (label.startswith("Semi-Annually with") & F.lit(semi_due))
        | (label.startswith("Annually with") & F.lit(annual_due))
    )
    known = label.isin(QUARTERLY_ZEROS, QUARTERLY_NONZEROS, QUARTERLY_NOT_REPORTED, SEMI_ZEROS,
                       SEMI_NONZEROS, ANNUAL_ZEROS, ANNUAL_NONZEROS)
    with_zeros = label.endswith("with Zeros")
    return (
        F.when(label.isNull() | ~known, F.lit("No"))
        .when(due & with_zeros, yes_no(x.isNull() | (x != 0)))
        .when(due, yes_no(x.isNull() | (x == 0)))
        .otherwise(yes_no(x.isNotNull()))
    )


def variance_columns(vals: Column, cal: Calendar) -> dict[str, Column]:
    curr = _at(vals, cal.n)
    prev = _at(vals, cal.n - 1) if cal.n > 1 else F.lit(None).cast("double")
    amt = curr - prev
    pct = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(curr == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
        .otherwise(F.bround(amt / F.abs(prev) * 100.0, 2))
    )
    return {"value_curr": curr, "value_prev": prev, "variance_amt": amt, "variance_pct": pct}


def baseline_array(vals: Column, label: Column, cal: Calendar) -> Column:
    """Look-back values (nulls kept) chosen by cadence label."""
    return (
        F.when(label.startswith("Quarterly with"), _pick(vals, cal.quarterly_baseline_idx()))
        .when(label.startswith("Semi-Annually with"), _pick(vals, cal.semi_baseline_idx()))
        .when(label.startswith("Annually with"), _pick(vals, cal.annual_baseline_idx()))
        .otherwise(_pick(vals, cal.prior_idx()))
    )


def baseline_periods(label: Column, cal: Calendar) -> Column:
    def dates(idx):
        if not idx:
            return F.array().cast("array<date>")
        return F.array(*[F.lit(cal.dates[i - 1]) for i in idx])

    return (
        F.when(label.startswith("Quarterly with"), dates(cal.quarterly_baseline_idx()))
        .when(label.startswith("Semi-Annually with"), dates(cal.semi_baseline_idx()))
        .when(label.startswith("Annually with"), dates(cal.annual_baseline_idx()))
        .otherwise(dates(cal.prior_idx()))
    )


def sorted_median(sorted_arr: Column) -> Column:
    """Median of an ascending array without nulls; mean of the middle two for even sizes."""
    n = F.size(sorted_arr)
    lo = F.element_at(sorted_arr, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(sorted_arr, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def array_mean(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(n > 0, F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n)


def centered_ss(arr: Column) -> Column:
    """Sum of squared deviations from the mean in one pass: sums are shifted by the
    first element, so no per-element mean is recomputed and large levels do not cancel."""
    x1 = F.element_at(arr, 1)
    s1 = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - x1))
    s2 = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - x1) * (x - x1))
    return F.when(F.size(arr) > 0, F.greatest(s2 - s1 * s1 / F.size(arr), F.lit(0.0)))


def array_sd(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(n > 1, F.sqrt(centered_ss(arr) / (n - 1)))


def mad_about(arr: Column, center: Column) -> Column:
    return sorted_median(F.array_sort(F.transform(arr, lambda x: F.abs(x - center))))


# --------------------------------------------------------------------------------------
# Shapiro-Wilk (Royston 1992/1995 approximation)
# --------------------------------------------------------------------------------------

# Polynomial coefficients of Royston's algorithm AS R94 (constant term first):
# c1, c2 correct the two largest weights; the p-value uses g for the small-sample
# bound, c3 and c4 for 4 <= n <= 11, c5 and c6 for n >= 12.
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_G = (-2.273, 0.459)
SW_C3 = (0.544, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)


def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_weights(n: int) -> list[float]:
    """The n//2 Shapiro-Wilk coefficients for the upper half of an ordered sample."""
    if n == 3:
        return [math.sqrt(0.5)]
    half = n // 2
    m = [-norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)]
    summ2 = 2.0 * sum(v * v for v in m)
    ssumm2 = math.sqrt(summ2)
    rsn = 1.0 / math.sqrt(n)
    a1 = _poly(SW_C1, rsn) + m[0] / ssumm2
    if n > 5:
        a2 = _poly(SW_C2, rsn) + m[1] / ssumm2
        fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
        rest = [v / fac for v in m[2:]]
        return [a1, a2] + rest
    fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
    return [a1] + [v / fac for v in m[1:]]


def shapiro_weight_table(spark: SparkSession, max_n: int) -> DataFrame:
    """(n, weights) for 3 <= n <= max_n; its size is bounded by the calendar length."""
    rows = [(n, shapiro_weights(n)) for n in range(3, max(3, max_n) + 1)]
    schema = T.StructType([T.StructField("sw_n", T.IntegerType()),
                           T.StructField("sw_a", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(rows, schema)


def shapiro_w(xs: Column, a: Column) -> Column:
    """W statistic of an ascending sample ``xs`` with upper-half weights ``a``."""
    n = F.size(xs)
    num = F.aggregate(
        F.sequence(F.lit(1), F.size(a)), F.lit(0.0),
        lambda acc, i: acc + F.element_at(a, i) * (F.element_at(xs, n + 1 - i) - F.element_at(xs, i)))
    ssq = centered_ss(xs)
    return F.least(num * num / ssq, F.lit(1.0))


def _poly_col(coefs, x: Column) -> Column:
    return reduce(lambda acc, c: acc * x + c, list(reversed(coefs))[1:], F.lit(coefs[-1]))


def shapiro_p(w: Column, n: Column) -> Column:
    """Royston's p-value for W with sample size n (n >= 3)."""
    nd = n.cast("double")
    p3 = F.greatest(F.lit(0.0), 6.0 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3.0))
    w1 = F.log(1.0 - w)
    gamma = _poly_col(SW_G, nd)
    y_small = -F.log(gamma - w1)
    m_small = _poly_col(SW_C3, nd)
    s_small = F.exp(_poly_col(SW_C4, nd))
    xx = F.log(nd)
    m_large = _poly_col(SW_C5, xx)
    s_large = F.exp(_poly_col(SW_C6, xx))
    return (
        F.when(n == 3, F.least(p3, F.lit(1.0)))
        .when(w >= 1.0, F.lit(1.0))
        .when(n <= 11, F.when(w1 >= gamma, F.lit(1e-99)).otherwise(normal_sf_col((y_small - m_small) / s_small)))
        .otherwise(normal_sf_col((w1 - m_large) / s_large))
    )


# --------------------------------------------------------------------------------------
# Series-level review
# --------------------------------------------------------------------------------------

def with_cadence(series: DataFrame, cal: Calendar) -> DataFrame:
    return series.withColumn("reporting_frequency", cadence_label(F.col("vals"), cal))


def with_normality(series: DataFrame, cal: Calendar) -> DataFrame:
    """Adds ``n_values``, ``sw_pval`` and ``normality`` from all non-null prior values."""
    spark = series.sparkSession
    xs = F.array_sort(_nonnull(_pick(F.col("vals"), cal.prior_idx())))
    staged = series.withColumn("_xs", xs).withColumn("n_values", F.size("_xs").cast("bigint"))
    weights = F.broadcast(shapiro_weight_table(spark, cal.n))
    joined = staged.join(weights, staged["n_values"] == weights["sw_n"], "left")
    w = shapiro_w(F.col("_xs"), F.col("sw_a"))
    constant = F.array_min("_xs") == F.array_max("_xs")
    pval = F.bround(shapiro_p(w, F.col("n_values")), 4)
    return (
        joined.withColumn("sw_pval", F.when(F.col("n_values") < 3, F.lit(None).cast("double"))
                          .when(constant, F.lit(1.0)).otherwise(pval))
        .withColumn("normality", F.when(F.col("n_values") < 3, F.lit("Insufficient Data"))
                    .when(constant, F.lit("Yes"))
                    .when(F.col("sw_pval") < 0.05, F.lit("No")).otherwise(F.lit("Yes")))
        .drop("_xs", "sw_n", "sw_a")
    )


def with_outliers(series: DataFrame, cal: Calendar, pooled_center: Column | None = None) -> DataFrame:
    """Adds ``outlier_score`` and ``outlier``; needs cadence and normality columns.

    ``pooled_center`` replaces the centre the MAD is measured from (the median pooled
    over a cadence class); by default each series uses its own baseline median.
    """
    b = F.array_sort(_nonnull(baseline_array(F.col("vals"), F.col("reporting_frequency"), cal)))
    x = _at(F.col("vals"), cal.n)
    staged = series.withColumn("_b", b)
    med = sorted_median(F.col("_b"))
    center = pooled_center if pooled_center is not None else med
    mad = mad_about(F.col("_b"), center)
    sd = array_sd(F.col("_b"))
    normal = F.col("normality") == "Yes"
    spread = F.when(normal, sd).when(F.col("normality") == "No", mad)
    raw = F.when(normal, (x - array_mean(F.col("_b"))) / sd).otherwise(0.6745 * (x - med) / mad)
    score = (
        F.when(~F.col("normality").isin("Yes", "No") | F.col("normality").isNull(), F.lit(0.0))
        .when(F.size("_b") == 0, F.lit(0.0))
        .when(spread.isNull() | (spread <= 0), F.lit(0.0))
        .when(x.isNull(), F.lit(None).cast("double"))
        .otherwise(raw)
    )
    return (staged.withColumn("outlier_score", score)
            .withColumn("outlier", F.when(F.abs(F.col("outlier_score")) > 3, "Yes").otherwise("No"))
            .drop("_b"))


def pooled_centers(series: DataFrame, cal: Calendar) -> DataFrame:
    """Median of all baseline values of an entity's non-normal series per cadence label."""
    b = _nonnull(baseline_array(F.col("vals"), F.col("reporting_frequency"), cal))
    return (
        series.where(F.col("normality") == "No")
        .select("entity", "reporting_frequency", F.explode(b).alias("b"))
        .groupBy("entity", "reporting_frequency")
        .agg(F.median("b").alias("pooled_center"))
    )


def with_breach_and_variance(series: DataFrame, cal: Calendar) -> DataFrame:
    x = _at(F.col("vals"), cal.n)
    out = series.withColumns(variance_columns(F.col("vals"), cal))
    return out.withColumn("zero_balance_breached", breach_flag(F.col("reporting_frequency"), x, cal))


def review(series: DataFrame, cal: Calendar, center: str = "series") -> DataFrame:
    """All per-series review columns: cadence, variance, breach, normality and outliers."""
    s = with_breach_and_variance(with_cadence(series, cal), cal)
    s = with_normality(s, cal)
    if center == "pooled":
        centers = pooled_centers(s, cal)
        s = s.join(centers, ["entity", "reporting_frequency"], "left")
        return with_outliers(s, cal, F.col("pooled_center")).drop("pooled_center")
    if center != "series":
        raise ValueError("center must be 'series' or 'pooled'")
    return with_outliers(s, cal)


def baseline_rows(series: DataFrame, cal: Calendar) -> DataFrame:
    """One row per series and look-back period, with the panel value (nulls kept)."""
    label = F.col("reporting_frequency")
    return series.select(
        *KEYS,
        F.explode(F.arrays_zip(baseline_periods(label, cal).alias("period"),
                               baseline_array(F.col("vals"), label, cal).alias("value"))).alias("z"),
    ).select(*KEYS, F.col("z.period").alias("period"), F.col("z.value").cast("double").alias("value"))
